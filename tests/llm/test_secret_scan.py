"""Random tokens among ordinary ones, and the query's columns against a plain search."""

import hashlib
import os
import random
import re
import string

import pytest

from mercata.llm import secret_scan

# Made-up credentials and names, for the tests only.
SYLLABLES = ["ba", "con", "der", "est", "fi", "gra", "hol", "in", "jus", "ket", "lo", "men", "nor",
             "or", "per", "qua", "res", "sto", "ti", "un", "ver", "wa", "ex", "you", "za"]
ALPHABETS = {"base32": string.ascii_uppercase + "234567",
             "small": string.ascii_lowercase + string.digits,
             "base62": string.ascii_letters + string.digits}


def ordinary_token(rng):
    """A long name as programs, paths and web addresses have them."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(rng.randint(4, 6))]
    style = rng.randrange(5)
    if style == 0:
        return "".join(w.capitalize() for w in words)
    if style == 1:
        return "".join(words)
    if style == 2:
        return "".join(words).upper()
    return "-_"[style - 3].join([*words, str(rng.randint(1, 2030))])


@pytest.mark.parametrize("dominant", [False, True])
def test_random_tokens_are_found_among_ordinary_ones(spark, dominant):
    rng = random.Random(8)
    planted = [(kind, "".join(rng.choices(symbols, k=rng.randint(24, 40))))
               for kind, symbols in ALPHABETS.items() for _ in range(60)]
    names = [("", t) for t in (ordinary_token(rng) for _ in range(60 if dominant else 18_000))
             if len(t) >= 20]
    rows = [(i, f"see {t} there", kind) for i, (kind, t) in enumerate(planted + names)]
    found = secret_scan.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, kind string"))
    found = found.selectExpr("kind", "size(random) AS n").where("n > 0").collect()
    for kind in ALPHABETS:
        assert sum(r.kind == kind for r in found) >= 45, kind
    assert sum(r.kind == "" for r in found) <= 0.01 * len(found) + 1


def test_query_lists_the_spans_of_a_plain_search(spark, tmp_path):
    rows = [(1, "é password = 'hunter22' token=token:abcdefgh"), (2, "AKIA" + "A1B2" * 5), (3, None),
            (4, "api_key: " + "0af3" * 8 + "\nPASSWD=abc"), (5, ""), (5, ""), (6, "12345" * 10)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        os.path.join(str(tmp_path), "documents.parquet"))
    want = []
    for doc_id, text in rows:
        spans = sorted((m.start(), place, m.end(), kind)
                       for place, (kind, pattern, group, least) in enumerate(secret_scan.FORMS)
                       for m in re.finditer(pattern, text or "", re.A) if len(m.group(group)) >= least)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        want.append((doc_id, *[sum(s[3] == kind for s in spans) for kind, *_ in secret_scan.FORMS],
                     hashlib.sha256(listed.encode()).hexdigest(), listed, 0))
    got = secret_scan.scan_secrets(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
