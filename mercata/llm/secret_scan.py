r"""Finds secrets in texts by known forms and by the randomness of long tokens.

Known forms are assignments to a password-like name, access keys and long hexadecimal strings.
Beyond them, every token of 20 or more characters from an encoding's alphabet is tested for being
a random string of that encoding. Three tests compare it with ordinary tokens: its characters are
spread evenly (chi-squared, as the share of equal pairs among them), it changes between small
letters, capitals, digits and signs often (runs), and vowels don't follow from the character before
(serial correlation; language alternates). What is ordinary is learned for each encoding from the
median of the texts' own tokens. The three results are combined into one p value (Stouffer). Short
tokens can't reach small p values, so the Benjamini-Hochberg limit on false discoveries is found for
each encoding and length band apart. Numbers are never random tokens.

Defined results: a null text counts as an empty one and gives no spans; positions are code points,
ends exclusive; overlapping finds of different known forms all stay, a random token is tested
and reported only where no known form was found; repeated rows give a row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.session import ensure_checkpoint_dir
from mercata.sources.tables import read_table

#: Kind, pattern, group whose length counts, and its least length, in the order of the report.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
RUN = r"[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"

VOWEL = "[AEIOUaeiou]"

#: Encodings by alphabet size, the first that fits: pattern, what language written in it has, and
#: what random strings have. Both are shares of equal pairs of characters, shares of neighbours of
#: another class, and strengths of the correlation of neighbours.
ENCODINGS = {
    16: ("^([0-9a-f]+|[0-9A-F]+)$", (0.15, 0.1, 0.3), (1 / 16, 0.47, 0.0)),
    32: ("^[A-Z2-7]+=*$", (0.06, 0.02, 0.3), (1 / 32, 0.3, 0.0)),
    36: ("^([0-9a-z]+|[0-9A-Z]+)$", (0.06, 0.02, 0.3), (1 / 36, 0.4, 0.0)),
    62: ("^[A-Za-z0-9]+$", (0.05, 0.25, 0.35), (1 / 62, 0.62, 0.0)),
    64: ("", (0.055, 0.25, 0.3), (1 / 64, 0.64, 0.0)),
}
#: Learned values count up to this part of the way from language to random strings, so that an
#: encoding seen mostly in secrets doesn't make them ordinary.
MOST_RANDOM = 1 / 4
FALSE_DISCOVERIES = 0.01


def match_spans(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value).

    Start positions come from the lengths of the matches and of the text between them.
    """
    zero = F.lit(0)
    parts = F.zip_with(F.split(text, pattern, -1),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, match: F.named_struct(F.lit("gap"), F.length(before),
                                                            F.lit("match"), match))
    parts = F.arrays_zip(parts.alias("part"), F.regexp_extract_all(text, F.lit(pattern),
                                                                   F.lit(group)).alias("value"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["part"]["gap"]
        end = start + F.coalesce(F.length(item["part"]["match"]), zero)
        span = F.named_struct(F.lit("start"), start, F.lit("end"), end, F.lit("value"), item["value"])
        return F.named_struct(
            F.lit("at"), end,
            F.lit("found"), F.when(F.length(item["value"]) >= least,
                                   F.concat(state["found"], F.array(span)))
            .otherwise(state["found"]))

    start = F.named_struct(F.lit("at"), zero, F.lit("found"), empty)
    return F.when(F.rlike(text, F.lit(pattern)),
                  F.aggregate(parts, start, add, lambda state: state["found"])).otherwise(empty)


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (to about one percent)."""
    size = F.abs(z)
    tail = 0.5 * F.exp(-0.717 * size - 0.416 * size * size)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def measures(token: Column) -> Column:
    """The token's encoding, length and the three quantities that the battery tests."""
    n = F.length(token).cast("double")
    encoding = F.when(F.rlike(token, F.lit("^[0-9]+$")), F.lit(None).cast("int"))
    for size, (pattern, *_) in ENCODINGS.items():
        encoding = encoding.when(F.rlike(token, F.lit(pattern)), size)
    squares = F.aggregate(F.split(F.lit(SYMBOLS), ""), F.lit(0.0), lambda total, symbol: total
                          + F.pow(n - F.length(F.replace(token, symbol, F.lit(""))), F.lit(2.0)))
    vowels = F.regexp_count(token, F.lit(VOWEL)) / n
    together = F.regexp_count(token, F.lit(f"{VOWEL}(?={VOWEL})")) / (n - 1)
    serial = F.try_divide(together - vowels * vowels, vowels - vowels * vowels)
    return F.named_struct(
        F.lit("encoding"), encoding, F.lit("length"), n,
        F.lit("equal_pairs"), (squares - n) / (n * (n - 1)),
        F.lit("changes"), (F.regexp_count(token, F.lit(RUN)) - 1) / (n - 1),
        F.lit("dependence"), F.abs(F.coalesce(serial, F.lit(1.0))))


def learn_ordinary(tokens: DataFrame) -> dict[int, tuple[float, float, float]]:
    """Equal pairs, class changes and dependence of ordinary tokens, for each encoding."""
    medians = {r["encoding"]: r[1:] for r in tokens.where("encoding IS NOT NULL")
               .groupBy("encoding").agg(*[F.percentile_approx(c, 0.5) for c in
                                          ("equal_pairs", "changes", "dependence")]).collect()}
    ordinary = {}
    for size, (_, language, random) in ENCODINGS.items():
        limits = [a + MOST_RANDOM * (b - a) for a, b in zip(language, random)]
        pairs, changes, dependence = medians.get(size, language)
        ordinary[size] = (max(pairs, limits[0]), min(changes, limits[1]),
                          max(dependence, limits[2]))
    return ordinary


def randomness(token: Column, ordinary: dict[int, tuple[float, float, float]]) -> Column:
    """(encoding, length band, evidence): evidence is ``floor(-10 log10 p)`` of the battery."""
    n = token["length"]
    z = F.lit(None).cast("double")
    for size, (pairs, changes, dependence) in ordinary.items():
        uniform = (pairs - token["equal_pairs"]) / F.sqrt(4 * pairs / (n * (n - 1)))
        spread = max(changes, 0.05)
        runs = (token["changes"] - changes) / F.sqrt(spread * (1 - spread) / (n - 1))
        independent = (dependence - token["dependence"]) * F.sqrt(n)
        z = F.when(token["encoding"] == size, (uniform + runs + independent) / 3 ** 0.5).otherwise(z)
    p = F.greatest(upper_tail(z), F.lit(1e-300))
    return F.named_struct(F.lit("encoding"), token["encoding"],
                          F.lit("band"), F.floor(F.log2(n)).cast("int"),
                          F.lit("evidence"), F.floor(-10 * F.log10(p)).cast("int"))


def evidence_needed(tokens: DataFrame) -> dict[tuple[int, int], int]:
    """Least evidence per encoding and length band that keeps false discoveries in bounds.

    Counts all tokens by evidence, so the result has one row per encoding and band (under 200).
    """
    counts = tokens.groupBy("encoding", "band", "evidence").agg(F.count(F.lit(1)).alias("tokens"))
    rows = counts.sparkSession.sql(f"""
        SELECT encoding, band, min(evidence) AS least FROM (
          SELECT encoding, band, evidence,
                 sum(tokens) OVER (PARTITION BY encoding, band ORDER BY evidence DESC) AS as_strong,
                 sum(tokens) OVER (PARTITION BY encoding, band) AS all_tokens
          FROM {{counts}})
        WHERE pow(10, -evidence / 10) <= {FALSE_DISCOVERIES} * as_strong / all_tokens
        GROUP BY encoding, band""", counts=counts).collect()
    return {(r["encoding"], r["band"]): r["least"] for r in rows}


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known`` and ``random``: arrays of (start, place, end, kind) in order of position."""
    ensure_checkpoint_dir(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))

    def labelled(spans: Column, kind: str, place: int) -> Column:
        return F.transform(spans, lambda s: F.named_struct(
            F.lit("start"), s["start"], F.lit("place"), F.lit(place), F.lit("end"), s["end"],
            F.lit("kind"), F.lit(kind)))

    known = [labelled(match_spans(content, pattern, group, least), kind, place)
             for place, (kind, pattern, group, least) in enumerate(FORMS)]
    rest = [c for c in docs.columns if c not in (text, "known", "random", "_tokens")]

    def is_unknown(token: Column) -> Column:
        return ~F.exists("known", lambda s: (s["start"] < token["end"])
                         & (token["start"] < s["end"]))

    spans = (docs.select(*rest, F.array_sort(F.concat(*known)).alias("known"),
                         match_spans(content, TOKEN).alias("_tokens"))
             .withColumn("_tokens", F.transform(
                 F.filter("_tokens", is_unknown), lambda s: F.named_struct(
                     F.lit("start"), s["start"], F.lit("end"), s["end"],
                     F.lit("measures"), measures(s["value"])))).checkpoint())
    ordinary = learn_ordinary(spans.select(F.inline("_tokens.measures")))
    tested = spans.withColumn("_tokens", F.transform("_tokens", lambda s: F.named_struct(
        F.lit("start"), s["start"], F.lit("end"), s["end"],
        F.lit("test"), randomness(s["measures"], ordinary))))
    needed = evidence_needed(tested.select(F.inline("_tokens.test")).where("encoding IS NOT NULL"))

    def is_random(token: Column) -> Column:
        test, passes = token["test"], F.lit(False)
        for (encoding, band), least in needed.items():
            passes = passes | ((test["encoding"] == encoding) & (test["band"] == band)
                               & (test["evidence"] >= least))
        return passes

    return tested.withColumn("random", labelled(F.filter("_tokens", is_random), "random",
                                                len(FORMS))).drop("_tokens")


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the number of finds per known form and every span."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    counts = [count_of(kind).alias(f"n_{kind}") for kind, *_ in FORMS]
    every = F.array_sort(F.concat("known", "random"))
    return found.select("doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(every).alias("spans"),
                        F.size("random").cast("long").alias("n_random"))
