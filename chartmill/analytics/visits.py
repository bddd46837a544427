"""Reports on visit activity by patient, diagnosis, location and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.analytics.common import (
    PATIENT_HASH_TO_BINARY,
    build_icd_lookup,
    visits_with_demographics,
)
from chartmill.functions.text import normalize_code
from chartmill.operators.joins import lookup
from chartmill.plans.settings import DEFAULT_SETTINGS, RunSettings
from chartmill.plans.star import load_star_schema, load_pseudonymized_star_schema
from chartmill.scratch import resolve_output_dir
from chartmill.sinks.tables import write_table

# Lab tests pivoted into columns in the denormalised view.
KEY_TESTS = {"glucose": "GLUCOSE", "sodium": "SODIUM", "flu_a": "FLU A"}

# 2**14 registers take at most 16 kB per sketch and give a standard error of 0.8%.
_SKETCH_PRECISION = 14

# Each cube dimension's bit in the `rolled_up` grouping ID, set when the dimension is rolled up.
_DIMENSION_BITS = {"visit_year": 8, "age_band": 4, "gender": 2, "chapter": 1}
_GRAND_TOTAL_GROUPING_ID = sum(_DIMENSION_BITS.values())
# Every subset of the dimensions is a prefix of one of these sort orders.
_DIMENSION_SORT_ORDERS = (
    ("visit_year", "age_band", "gender", "chapter"),
    ("visit_year", "gender", "age_band", "chapter"),
    ("age_band", "gender", "chapter", "visit_year"),
    ("age_band", "chapter", "gender", "visit_year"),
    ("gender", "chapter", "visit_year", "age_band"),
    ("chapter", "visit_year", "age_band", "gender"),
)


def visit_star_view(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Denormalise the star schema to one row per visit with patient, diagnosis and key lab results.

    Intended for tools that cannot join. Duplicate ICD dimension rows and multiple labs per visit do
    not cause fan-out.
    """
    star = load_pseudonymized_star_schema(spark, folder, settings)
    lab_pivot_cols = (
        F.max(F.when(F.col("test_name") == test, F.col("test_value"))).alias(name)
        for name, test in KEY_TESTS.items()
    )
    visit_cols = (
        "visit_id",
        "provider_id",
        "visit_date",
        "icd_code",
        "patient_id_hash",
    )
    visits = visits_with_demographics(star).select(*visit_cols, "gender", "age_years")
    icd_lookup = build_icd_lookup(star.dim_icd, "icd_description", "chapter")
    return lookup(
        star.with_lab_count(visits, *lab_pivot_cols), icd_lookup, ["icd_code"]
    ).select(*visits.columns, "icd_description", "chapter", "lab_count", *KEY_TESTS)


def visit_cube(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a cube of exact visit, distinct patient and distinct provider counts.

    The dimensions are year, age band, gender and ICD chapter. `rolled_up` is the grouping ID: a
    bitmask of the rolled-up dimensions, with values 8, 4, 2 and 1 respectively.
    """
    star = load_pseudonymized_star_schema(spark, folder, settings)
    # Stack each visit into a patient row and a provider row. Pre-aggregating by member (patient or
    # provider) limits skew: no member has more rows than the cube has cells.
    member_counts = (
        lookup(
            visits_with_demographics(star),
            build_icd_lookup(star.dim_icd, "chapter"),
            ["icd_code"],
        )
        .selectExpr("*", PATIENT_HASH_TO_BINARY)
        .selectExpr(
            "year(visit_date) AS visit_year",
            """CASE WHEN age_years < 18 THEN '0-17' WHEN age_years < 40 THEN '18-39'
                    WHEN age_years < 65 THEN '40-64' WHEN age_years >= 65 THEN '65+' END
               AS age_band""",
            "gender",
            "chapter",
            "stack(2, true, patient, false, binary(provider_id)) AS (is_patient, member)",
        )
        .filter("member IS NOT NULL")
        .groupBy(*_DIMENSION_BITS, "is_patient", "member")
        .agg(F.count("*").alias("visits"))
    )
    # First-row flags are additive, unlike distinct counts, so only the aggregated cells need to be
    # exploded for each grouping set.
    flag_sums = (
        F.sum(F.getbit("marks", F.lit(gid)))
        for gid in range(_GRAND_TOTAL_GROUPING_ID + 1)
    )
    cells = (
        _flag_first_row_per_subtotal(member_counts)
        .groupBy(*_DIMENSION_BITS, "is_patient")
        .agg(F.sum("visits").alias("visits"), F.array(*flag_sums).alias("marked"))
    )
    dimension_exprs = (
        f"IF(rolled_up & {bit} = 0, {name}, NULL) AS {name}"
        for name, bit in _DIMENSION_BITS.items()
    )
    return (
        cells.selectExpr("*", "posexplode(marked) AS (rolled_up, members)")
        .selectExpr("rolled_up", *dimension_exprs, "is_patient", "members", "visits")
        .groupBy("rolled_up", *_DIMENSION_BITS)
        .agg(
            F.expr("sum(IF(is_patient, 0, visits)) AS visits"),
            F.expr("coalesce(sum(members) FILTER (WHERE is_patient), 0) AS patients"),
            F.expr(
                "coalesce(sum(members) FILTER (WHERE NOT is_patient), 0) AS providers"
            ),
        )
    )


def location_daily_volume(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count daily visits per location, with a 7-day rolling mean and the count 52 weeks earlier.

    Intended for staff planning. Days without visits have no row and count as 0 in both comparisons.
    """
    daily = (
        load_star_schema(spark, folder, settings)
        .fact_visit.groupBy("location", F.to_date("visit_date").alias("visit_day"))
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("provider_id").alias("providers"),
        )
    )
    window = Window.partitionBy("location").orderBy(F.unix_date("visit_day"))
    prior_year_visits = F.sum("visits").over(window.rangeBetween(-364, -364))
    return daily.withColumns(
        {
            "mean_7d": F.sum("visits").over(window.rangeBetween(-6, 0)) / 7,
            "visits_year_before": F.coalesce(prior_year_visits, F.lit(0)),
        }
    )


def billing_rollup(
    spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up charges and refunds by currency, location and month, never summing across currencies.

    `rollup_level` is `month`, `location` or `currency`. Refunds remain negative, and
    `unpriced_visits` counts visits with a missing or unparseable amount.
    """
    visits = load_star_schema(spark, folder, settings).fact_visit.select(
        normalize_code("currency").alias("currency"),
        "location",
        F.trunc("visit_date", "month").alias("visit_month"),
        "billable_amount",
    )
    group_cols = ["currency", "location", "visit_month"]
    # Sum as decimal so the result does not depend on task completion order.
    sum_expr = "sum(CAST(billable_amount AS decimal(31, 15)))"
    monthly = visits.groupBy(*group_cols).agg(
        F.expr("count(*) AS visits"),
        F.expr("count_if(billable_amount IS NULL) AS unpriced_visits"),
        F.expr(f"{sum_expr} FILTER (WHERE billable_amount > 0) AS charges"),
        F.expr(f"{sum_expr} FILTER (WHERE billable_amount < 0) AS refunds"),
    )
    totals = monthly.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.grouping_id().alias("spanned"),
        *(
            F.sum(name).alias(name)
            for name in ("visits", "unpriced_visits", "charges", "refunds")
        ),
    )
    return totals.selectExpr(
        "decode(spanned, 0, 'month', 1, 'location', 'currency') AS rollup_level",
        *group_cols,
        "visits",
        "unpriced_visits",
        "coalesce(double(charges), 0) AS charges",
        "coalesce(double(refunds), 0) AS refunds",
    )


def approx_distinct_patients(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    settings: RunSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate distinct patient counts by location, by year, by both and overall.

    One HyperLogLog sketch per location and year is written to `summaries/patient_sketches`. Rollups
    merge the stored sketches, so a patient who appears in several groups is counted only once.
    """
    sketches = (
        load_pseudonymized_star_schema(spark, folder, settings)
        .fact_visit.filter("patient_id_hash IS NOT NULL")
        .groupBy("location", F.year("visit_date").alias("visit_year"))
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("patient_id_hash", _SKETCH_PRECISION).alias("patients"),
        )
    )
    path = f"{resolve_output_dir(spark, output_dir)}/summaries/patient_sketches"
    rollup_level_expr = (
        "get(array('location_year', 'location', 'year', 'all'), int(grouping_id()))"
    )
    return (
        write_table(sketches, path)
        .cube("location", "visit_year")
        .agg(
            F.expr(rollup_level_expr).alias("rollup_level"),
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
        .select("rollup_level", "location", "visit_year", "visits", "approx_patients")
    )


def _flag_first_row_per_subtotal(member_counts: DataFrame) -> DataFrame:
    """Add a `marks` bitmask that flags each member's first row in each subtotal.

    The bit position is the subtotal's grouping ID (`rolled_up`). With rows sorted by the subtotal's
    dimensions, a row is flagged if it has no previous row or differs from it in those dimensions.
    """
    flagged = member_counts.withColumn("marks", F.lit(0))
    seen_gids = set()
    for sort_cols in _DIMENSION_SORT_ORDERS:
        window = Window.partitionBy("member", "is_patient").orderBy(*sort_cols)
        grouping_id = _GRAND_TOTAL_GROUPING_ID
        is_first = F.lag("member").over(window).isNull()
        first_row_flags = {grouping_id: is_first}
        for name in sort_cols:
            grouping_id -= _DIMENSION_BITS[name]
            is_first |= ~F.lag(name).over(window).eqNullSafe(F.col(name))
            first_row_flags[grouping_id] = is_first
        bits = (
            first_row_flags[gid].cast("int") * 2**gid
            for gid in first_row_flags
            if gid not in seen_gids
        )
        flagged = flagged.withColumn("marks", sum(bits, F.col("marks")))
        seen_gids.update(first_row_flags)
    return flagged
