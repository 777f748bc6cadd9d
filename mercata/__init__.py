"""mercata: Spark-native reporting for a membership e-commerce warehouse.

Every report is a pure function from DataFrames (plus run parameters such as
``as_of``) to a DataFrame; the job runners in each ``plans`` module load the
input tables from a folder of Parquet files and call those functions.
"""

from datetime import date

#: Default run date of the reports; D-1 (2021-06-30) is the snapshot they pin.
DEFAULT_AS_OF = date(2021, 7, 1)

__all__ = ["DEFAULT_AS_OF"]
