"""Keeping the stored applicant feature table up to date as new history arrives.

The table is stored in versions. A full version holds every applicant; each
update adds a version with only the applicants whose history has changed, whose
rows replace earlier ones. A version counts from the moment its last file is in
place, so a stopped update leaves the table as it was, and a rerun finishes it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import rollup

#: After so many updates the table is written in full again, to keep reading it cheap.
FULL_EVERY = 20
KEY = "SK_ID_CURR"
#: Monthly tables, with the table that says whose a credit is, and the credit's key.
MONTHLY = {"bureau_balance": ("bureau", "SK_ID_BUREAU"), "pos_cash_balance": ("previous_application", "SK_ID_PREV"),
           "credit_card_balance": ("previous_application", "SK_ID_PREV"), "installments_payments": ("previous_application", "SK_ID_PREV")}


def feature_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The feature table of all applicants in ``tables``."""
    apps = tables["applications"]
    outside = rollup.bureau_applicant_features(tables["bureau"], rollup.bureau_balance_summary(tables["bureau_balance"]), apps)
    earlier = rollup.previous_applicant_features(
        tables["previous_application"], rollup.pos_cash_summary(tables["pos_cash_balance"]),
        rollup.credit_card_summary(tables["credit_card_balance"]), rollup.installment_behaviour(tables["installments_payments"]))
    return rollup.applicant_table(apps, outside, earlier)


def touched_applicants(tables: Mapping[str, DataFrame], arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Keys of the applicants who own a credit with a new monthly row."""
    owners = [tables[owner].join(arrived[name].select(key).distinct(), on=key, how="left_semi").select(KEY)
              for name, (owner, key) in MONTHLY.items() if name in arrived]
    every = owners[0]
    for more in owners[1:]:
        every = every.union(more)
    return tables["applications"].join(every.distinct(), on=KEY, how="left_semi").select(KEY)


def histories_of(tables: Mapping[str, DataFrame], applicants: DataFrame) -> dict[str, DataFrame]:
    """The rows of all tables that belong to some applicants."""
    own = {name: tables[name].join(applicants, on=KEY, how="left_semi") for name in ("applications", "bureau", "previous_application")}
    return own | {name: tables[name].join(own[owner].select(key).distinct(), on=key, how="left_semi") for name, (owner, key) in MONTHLY.items()}


def versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and folder of each complete version since the last full one, oldest first."""
    files = spark._jvm.org.apache.hadoop.fs
    root = files.Path(path)
    storage = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(root):
        return []
    names = sorted(s.getPath().getName() for s in storage.listStatus(root))
    complete = [n for n in names if storage.exists(files.Path(f"{path}/{n}/_SUCCESS"))]
    last = max((i for i, n in enumerate(complete) if n.endswith("full")), default=0)
    return [(int(n.split("-")[0]), f"{path}/{n}") for n in complete[last:]]


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Every applicant once, as the latest version that holds them has it."""
    (_, full), *updates = versions(spark, path)
    table = spark.read.parquet(full)
    if not updates:
        return table
    rows = [spark.read.parquet(folder).select(F.lit(n).alias("version"), F.struct(*table.columns).alias("row")) for n, folder in updates]
    changed = rows[0]
    for more in rows[1:]:
        changed = changed.union(more)
    latest = changed.groupBy(F.col("row")[KEY].alias("of")).agg(F.max_by("row", "version").alias("row")).select("row.*")
    return table.join(latest.select(KEY), on=KEY, how="left_anti").select(table.columns).union(latest)


def add_version(spark: SparkSession, path: str, rows: DataFrame, full: bool = False) -> None:
    """Store a version. The remains of a stopped one with the same number are overwritten."""
    number = max((n for n, _ in versions(spark, path)), default=0) + 1
    rows.write.mode("overwrite").parquet(f"{path}/{number:08d}-{'full' if full else 'part'}")


def rebuild(spark: SparkSession, path: str, tables: Mapping[str, DataFrame]) -> None:
    """Store the table of all applicants."""
    add_version(spark, path, feature_rows(tables), full=True)


def refresh(spark: SparkSession, path: str, tables: Mapping[str, DataFrame], arrived: Mapping[str, DataFrame]) -> DataFrame:
    """Bring the stored table up to date with monthly rows that have ``arrived`` and are in ``tables`` by now.

    Returns the rows of the applicants concerned, as stored. Running the same
    update again stores the same rows again.
    """
    applicants = touched_applicants(tables, arrived).persist(StorageLevel.MEMORY_AND_DISK)
    add_version(spark, path, feature_rows(histories_of(tables, applicants)))
    if len(versions(spark, path)) > FULL_EVERY:
        add_version(spark, path, stored_table(spark, path), full=True)
    return stored_table(spark, path).join(applicants, on=KEY, how="left_semi")
