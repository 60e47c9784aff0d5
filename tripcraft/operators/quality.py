"""Data-quality checks.  Each returns offending rows or per-check counts, so
an empty result (or zero failures) is a pass.  Suites of checks on one table
run as a single aggregation pass with ``count_if``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.operators import facts, staging
from tripcraft.schemas import GREEN, YELLOW, FeedRules

NOT_NULL_COLUMNS = ["vendor_id", "pickup_location_id", "dropoff_location_id", "trip_distance"]


class DataTestFailure(RuntimeError):
    """Raised when a data test of a build finds failing rows."""


def _stack(pairs: list[tuple[str, str]], names: tuple[str, str]) -> str:
    body = ", ".join(f"'{a}', `{b}`" for a, b in pairs)
    return f"stack({len(pairs)}, {body}) as ({names[0]}, {names[1]})"


def staging_tests(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """The ten staging data tests: not-NULL ids and distance, accepted service labels.

    One row per (model, test, column) with the failing row count and a status.
    """
    out = None
    for df, rules in ((green, GREEN), (yellow, YELLOW)):
        aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in NOT_NULL_COLUMNS]
        aggs.append(
            F.count_if(F.col("service_type").isNotNull() & (F.col("service_type") != F.lit(rules.label))).alias(
                "av_service_type"
            )
        )
        pairs = [(f"not_null|{c}", f"nn_{c}") for c in NOT_NULL_COLUMNS] + [("accepted_values|service_type", "av_service_type")]
        one = df.agg(*aggs).selectExpr(_stack(pairs, ("check", "failures"))).select(
            F.lit(rules.staging_model).alias("model"),
            F.split("check", r"\|").getItem(0).alias("test"),
            F.split("check", r"\|").getItem(1).alias("column_name"),
            F.col("failures").cast("long").alias("failures"),
        )
        out = one if out is None else out.unionByName(one)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def assert_tests_pass(results: DataFrame) -> DataFrame:
    """Raise :class:`DataTestFailure` if any test failed; return the results."""
    failed = results.where(F.col("status") != "pass").collect()
    if failed:
        raise DataTestFailure("data tests failed: " + ", ".join(f"{r.model}.{r.test}({r.column_name})" for r in failed))
    return results


RAW_NULL_COLUMNS = ["vendorid", "pulocationid", "dolocationid", "trip_distance", "total_amount", "pickup", "dropoff"]


def raw_null_checks(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """NULL counts of the raw columns staging and the fact rely on, per feed."""
    out = None
    for df, rules in ((green_raw, GREEN), (yellow_raw, YELLOW)):
        names = {
            "pickup": rules.pickup_col,
            "dropoff": rules.dropoff_col,
        }
        cols = [names.get(c, c) for c in RAW_NULL_COLUMNS]
        aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in cols] + [F.count(F.lit(1)).alias("__total")]
        one = (
            df.agg(*aggs)
            .selectExpr("__total", _stack([(c, c) for c in cols], ("column_name", "null_rows")))
            .select(
                F.lit(rules.label).alias("service_type"),
                "column_name",
                F.col("null_rows").cast("long"),
                F.col("__total").cast("long").alias("total_rows"),
            )
        )
        out = one if out is None else out.unionByName(one)
    return out


def _accepted_rules() -> list[tuple[str, object]]:
    return [
        ("vendorid", F.col("vendorid").isin(1, 2)),
        ("ratecodeid", F.col("ratecodeid").between(1, 6)),
        ("payment_type", F.col("payment_type").between(1, 6)),
        ("store_and_fwd_flag", F.col("store_and_fwd_flag").isin("Y", "N")),
    ]


def raw_accepted_values(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Raw code values outside their accepted lists, with row counts; NULL passes."""
    out = None
    for df, rules in ((green_raw, GREEN), (yellow_raw, YELLOW)):
        bad = [
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"))
            for c, _ in _accepted_rules()
        ]
        conds = [F.col(c).isNotNull() & ~ok for c, ok in _accepted_rules()]
        offenders = F.filter(
            F.array(*[F.when(cond, s) for cond, s in zip(conds, bad)]), lambda x: x.isNotNull()
        )
        one = (
            df.where(F.size(offenders) > 0)
            .select(F.inline(offenders))
            .groupBy("column_name", "bad_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(rules.label).alias("service_type"), "column_name", "bad_value", "rows")
        )
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_rows(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Distinct raw rows of one feed that occur two or more times."""
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return grouped.select(
        F.lit(rules.label).alias("service_type"),
        "vendorid",
        F.col(rules.pickup_col).alias("pickup_datetime"),
        F.col(rules.dropoff_col).alias("dropoff_datetime"),
        "pulocationid",
        "dolocationid",
        "total_amount",
        "source_file",
        F.col("copies").cast("long"),
    )


def duplicate_raw_trips(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Raw records delivered more than once, identical in every column."""
    return duplicate_rows(green_raw, GREEN).unionByName(duplicate_rows(yellow_raw, YELLOW))


def _delivered(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Raw rows with service_type, file_month (first day of the month in the file's name) and pickup_datetime."""
    month = F.to_date(F.concat(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1), F.lit("-01")))
    return raw.select(F.lit(rules.label).alias("service_type"), "source_file", month.alias("file_month"),
                      F.col(rules.pickup_col).alias("pickup_datetime"), "pulocationid", "total_amount")


def feed_month_inventory(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Per feed and monthly file: rows, rows with a pickup outside the file's month or the covered years, pickup days."""
    both = _delivered(green_raw, GREEN).unionByName(_delivered(yellow_raw, YELLOW))
    at = F.col("pickup_datetime")
    in_month = F.coalesce(F.trunc(at.cast("date"), "month") == F.col("file_month"), F.lit(False))
    in_range = F.coalesce(F.year(at).between(GREEN.first_year, GREEN.last_year), F.lit(False))
    return both.groupBy("service_type", "file_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~in_month).alias("off_month_rows"), F.count_if(~in_range).alias("out_of_range_rows"),
        F.count_distinct(at.cast("date")).alias("distinct_pickup_days"))


def late_arriving_trips(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Raw trips picked up before the month of the file that brought them, with the whole days between."""
    both = _delivered(green_raw, GREEN).unionByName(_delivered(yellow_raw, YELLOW))
    month_start = F.col("file_month").cast("timestamp_ntz")
    return both.where(F.col("pickup_datetime") < month_start).select(
        "service_type", "source_file", "file_month", "pickup_datetime", "pulocationid", "total_amount",
        F.timestamp_diff("DAY", F.col("pickup_datetime"), month_start).alias("days_late"))


def zone_relationships(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fact zone ids (pickup or dropoff) with no row in the zone lookup.

    The fact is reduced to counts per (column, id) first; the anti join then
    touches one row per distinct id.
    """
    ends = fact.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup_location_id").alias("column_name"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff_location_id").alias("column_name"), F.col("dropoff_location_id").alias("location_id")),
            )
        )
    ).where(F.col("location_id").isNotNull())
    counts = ends.groupBy("column_name", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    keys = lookup.select(F.col("locationid").cast("long").alias("location_id")).distinct()
    return counts.join(keys, "location_id", "left_anti").select("column_name", "location_id", "trips")


def raw_row_counts(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Rows held by each raw feed, repeated rows and rows with NULLs included."""
    g = green_raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(GREEN.label).alias("service_type"), "raw_rows")
    y = yellow_raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(F.lit(YELLOW.label).alias("service_type"), "raw_rows")
    return g.unionByName(y)


class ControlTotalError(AssertionError):
    """A file's rows did not all arrive in the raw table."""


def load_control_totals(delivered: DataFrame, green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Rows and money of each monthly file at every stage from the file to the fact.

    ``delivered`` has source_file and file_rows of every file; the raw tables carry source_file.
    """
    loaded = green_raw.select("source_file", "total_amount").union(yellow_raw.select("source_file", "total_amount"))
    union = staging.trips_unioned(staging.stage_green(green_raw, keep=["source_file"]), staging.stage_yellow(yellow_raw, keep=["source_file"]))
    rows = lambda name: F.count(F.lit(1)).alias(name)
    return (
        delivered.join(loaded.groupBy("source_file").agg(rows("loaded_rows"), F.sum("total_amount").alias("loaded_amount")), "source_file", "left")
        .join(union.groupBy("source_file").agg(rows("staged_rows")), "source_file", "left")
        .join(facts.fact_trips(union).groupBy("source_file").agg(rows("fact_rows"), F.sum("total_amount").alias("fact_amount")), "source_file", "left")
        .select(
            F.initcap(F.substring_index("source_file", "_", 1)).alias("service_type"), "source_file", "file_rows",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded_rows", "staged_rows", "fact_rows")], "loaded_amount", "fact_amount")
    )


def assert_all_loaded(totals: DataFrame) -> DataFrame:
    """Raise :class:`ControlTotalError` if a file's rows and its loaded rows differ; return the totals."""
    short = totals.where("file_rows <> loaded_rows").select("source_file", "file_rows", "loaded_rows").limit(5).collect()
    if short:
        raise ControlTotalError(f"rows lost or doubled in loading: {[tuple(row) for row in short]}")
    return totals
