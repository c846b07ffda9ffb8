"""Data-quality checks over raw rows, current rows, extracts and reference lists.

Checks are aggregations and joins that run where the data lies. Reference lists
(the carrier list, the extract list) join in the way that Spark picks by their size; the
airport list grows with the data and joins by a shuffled equi-join on code and
label, with the validity range applied as a join condition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.labels import label_city, label_name, label_parses, label_state
from tarmac.operators.keys import sequence_ids
from tarmac.operators.latest import copy_order, newest_first
from tarmac.plans.current import VERSION, listed_reports, month_start
from tarmac.plans.star_sql import with_current
from tarmac.schemas import CAUSE_COUNTS, CAUSE_DELAYS, MEASURES, RAW_COLUMNS, REPORT_KEY
from tarmac.sources.publish import write_table


def _any(conds: Sequence[F.Column]) -> F.Column:
    return reduce(or_, conds)


# History of names and labels.


def carrier_name_history(current: DataFrame) -> DataFrame:
    """Per (carrier, carrier_name) pair: first and last month and reports."""
    m = month_start()
    return (
        current.where(F.col("carrier_name").isNotNull())
        .groupBy("carrier", "carrier_name")
        .agg(F.min(m).alias("first_month"), F.max(m).alias("last_month"), F.count(F.lit(1)).alias("reports"))
    )


CARRIER_NAME_HISTORY_SQL = with_current("""
SELECT carrier, carrier_name, min(make_date(year, month, 1)) AS first_month,
       max(make_date(year, month, 1)) AS last_month, count(*) AS reports
FROM cur WHERE carrier_name IS NOT NULL GROUP BY carrier, carrier_name
""")


def airport_label_history(current: DataFrame) -> DataFrame:
    """Per (airport, packed label) pair: first and last month, reports and reporting carriers."""
    m = month_start()
    return (
        current.where(F.col("airport_name").isNotNull())
        .groupBy("airport", "airport_name")
        .agg(
            F.min(m).alias("first_month"),
            F.max(m).alias("last_month"),
            F.count(F.lit(1)).alias("reports"),
            F.countDistinct("carrier").alias("carriers"),
        )
    )


AIRPORT_LABEL_HISTORY_SQL = with_current("""
SELECT airport, airport_name, min(make_date(year, month, 1)) AS first_month,
       max(make_date(year, month, 1)) AS last_month, count(*) AS reports, count(DISTINCT carrier) AS carriers
FROM cur WHERE airport_name IS NOT NULL GROUP BY airport, airport_name
""")


def trim_space(c: str) -> F.Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def airport_rename_events(current: DataFrame) -> DataFrame:
    """Each change of an airport's label over time, ignoring surrounding white space.

    A code's labels are few, so the ordering window per code stays small.
    """
    labels = (
        current.where(F.col("airport_name").isNotNull())
        .withColumn("label", trim_space("airport_name"))
        .groupBy("airport", "label")
        .agg(F.min(month_start()).alias("first"))
    )
    w = Window.partitionBy("airport").orderBy("first", "label")
    return (
        labels.withColumn("old_label", F.lag("label").over(w))
        .where(F.col("old_label").isNotNull())
        .select("airport", F.col("first").alias("change_month"), "old_label", F.col("label").alias("new_label"))
    )


AIRPORT_RENAME_EVENTS_SQL = with_current(r"""
SELECT airport, first AS change_month, old_label, label AS new_label FROM (
  SELECT airport, label, first, lag(label) OVER (PARTITION BY airport ORDER BY first, label) AS old_label
  FROM (
    SELECT airport, regexp_replace(airport_name, '^\s+|\s+$', '', 'g') AS label, min(make_date(year, month, 1)) AS first
    FROM cur WHERE airport_name IS NOT NULL GROUP BY 1, 2
  )
) WHERE old_label IS NOT NULL
""")


# Reconciliation with reference lists.


def carrier_lookup_reconcile(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reported (carrier, name, year) triples that no carrier-list row covers, with the reason."""
    triples = current.groupBy("carrier", "carrier_name", "year").agg(F.count(F.lit(1)).alias("reports"))
    ref = lookup.select(
        F.col("carrier").alias("_c"),
        F.col("carrier_name").alias("_n"),
        F.col("first_year").alias("_f"),
        F.col("last_year").alias("_l"),
    ).distinct()
    joined = triples.join(ref, triples["carrier"] == ref["_c"], "left")
    same_name = F.col("_n") == F.col("carrier_name")
    in_years = (F.col("_f") <= F.col("year")) & (F.col("_l").isNull() | (F.col("year") <= F.col("_l")))
    flags = joined.groupBy("carrier", "carrier_name", "year", "reports").agg(
        F.max(F.col("_c").isNotNull()).alias("code_known"),
        F.max(F.coalesce(same_name, F.lit(False))).alias("name_known"),
        F.max(F.coalesce(same_name & in_years, F.lit(False))).alias("matched"),
    )
    reason = (
        F.when(~F.col("code_known"), "unknown_code")
        .when(F.col("carrier_name").isNull(), "null_name")
        .when(~F.col("name_known"), "name_mismatch")
        .otherwise("outside_years")
    )
    return flags.where(~F.col("matched")).select("carrier", "carrier_name", "year", "reports", reason.alias("reason"))


CARRIER_LOOKUP_RECONCILE_SQL = with_current("""
WITH t AS (SELECT carrier, carrier_name, year, count(*) AS reports FROM cur GROUP BY ALL),
l AS (SELECT DISTINCT * FROM carrier_lookup)
SELECT carrier, carrier_name, year, reports,
       CASE WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.carrier = t.carrier) THEN 'unknown_code'
            WHEN carrier_name IS NULL THEN 'null_name'
            WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.carrier = t.carrier AND l.carrier_name = t.carrier_name)
              THEN 'name_mismatch'
            ELSE 'outside_years' END AS reason
FROM t
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.carrier = t.carrier AND l.carrier_name = t.carrier_name
                  AND l.first_year <= t.year AND (l.last_year IS NULL OR t.year <= l.last_year))
""")


def airport_lookup_reconcile(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reported (airport, label) pairs with months that no in-force airport-list row covers."""
    ref = lookup.select(
        F.col("airport").alias("_a"), F.col("label").alias("_l"), F.col("valid_from").alias("_f"),
        F.col("valid_to").alias("_t"),
    ).distinct()
    rows = current.select("airport", "airport_name", month_start().alias("m"))
    in_force = (
        (rows["airport"] == ref["_a"])
        & (rows["airport_name"] == ref["_l"])
        & (ref["_f"] <= rows["m"])
        & (ref["_t"].isNull() | (rows["m"] < ref["_t"]))
    )
    unmatched = rows.join(ref, in_force, "left_anti")
    totals = rows.groupBy("airport", "airport_name").agg(F.count(F.lit(1)).alias("reports"))
    missing = unmatched.groupBy("airport", "airport_name").agg(
        F.count(F.lit(1)).alias("mismatched"), F.min("m").alias("first_month")
    )
    codes = lookup.select(F.col("airport").alias("_code")).distinct().withColumn("_known", F.lit(True))
    out = totals.join(
        missing,
        (totals["airport"] == missing["airport"]) & totals["airport_name"].eqNullSafe(missing["airport_name"]),
    ).select(totals["airport"], totals["airport_name"], "reports", "mismatched", "first_month")
    out = out.join(codes, out["airport"] == codes["_code"], "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_code")
        .when(F.col("airport_name").isNull(), "null_label")
        .otherwise("label_mismatch")
    )
    return out.select("airport", "airport_name", "reports", "mismatched", "first_month", reason.alias("reason"))


AIRPORT_LOOKUP_RECONCILE_SQL = with_current("""
WITH l AS (SELECT DISTINCT * FROM airport_lookup),
r AS (
  SELECT airport, airport_name, make_date(year, month, 1) AS m,
         EXISTS (SELECT 1 FROM l WHERE l.airport = cur.airport AND l.label = cur.airport_name
                 AND l.valid_from <= make_date(cur.year, cur.month, 1)
                 AND (l.valid_to IS NULL OR make_date(cur.year, cur.month, 1) < l.valid_to)) AS ok
  FROM cur
)
SELECT airport, airport_name, count(*) AS reports, count(*) FILTER (WHERE NOT ok) AS mismatched,
       min(m) FILTER (WHERE NOT ok) AS first_month,
       CASE WHEN airport NOT IN (SELECT airport FROM l) THEN 'unknown_code'
            WHEN airport_name IS NULL THEN 'null_label' ELSE 'label_mismatch' END AS reason
FROM r GROUP BY airport, airport_name HAVING count(*) FILTER (WHERE NOT ok) > 0
""")


# Measure consistency.


def delay_sum_mismatch(current: DataFrame) -> DataFrame:
    """Reports whose total delay minutes differ from the sum of the five cause delays."""
    cause_sum = reduce(add, [F.col(c) for c in CAUSE_DELAYS])
    full = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["arr_delay", *CAUSE_DELAYS]])
    return (
        current.where(full)
        .withColumn("cause_sum", cause_sum)
        .where(F.col("arr_delay") != F.col("cause_sum"))
        .select(*REPORT_KEY, "arr_delay", "cause_sum", (F.col("arr_delay") - F.col("cause_sum")).alias("diff"))
    )


DELAY_SUM_MISMATCH_SQL = with_current("""
SELECT year, month, carrier, airport, arr_delay, cause_sum, arr_delay - cause_sum AS diff FROM (
  SELECT *, carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay AS cause_sum FROM cur
) WHERE cause_sum IS NOT NULL AND arr_delay IS NOT NULL AND arr_delay <> cause_sum
""")


def cause_count_mismatch(current: DataFrame, tol: float = 0.05) -> DataFrame:
    """Reports whose five cause counts differ from the delayed-flight total by more than ``tol``."""
    ct_sum = reduce(add, [F.col(c) for c in CAUSE_COUNTS])
    full = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["arr_del15", *CAUSE_COUNTS]])
    return (
        current.where(full)
        .withColumn("ct_sum", ct_sum)
        .where(F.abs(F.col("ct_sum") - F.col("arr_del15")) > tol)
        .select(*REPORT_KEY, "arr_del15", "ct_sum", (F.col("ct_sum") - F.col("arr_del15")).alias("diff"))
    )


CAUSE_COUNT_MISMATCH_SQL = with_current("""
SELECT year, month, carrier, airport, arr_del15, ct_sum, ct_sum - arr_del15 AS diff FROM (
  SELECT *, carrier_ct + weather_ct + nas_ct + security_ct + late_aircraft_ct AS ct_sum FROM cur
) WHERE ct_sum IS NOT NULL AND arr_del15 IS NOT NULL AND abs(ct_sum - arr_del15) > 0.05
""")

# Range rules over the fifteen measures, in report order.
RANGE_RULES = [
    "negative_measure",
    "del15_over_flights",
    "cancelled_over_flights",
    "fractional_flights",
    "all_measures_null",
]


def measure_range_violations(current: DataFrame) -> DataFrame:
    """Per year and rule, the number of current reports breaking the rule (0 when none)."""
    conds = {
        "negative_measure": _any([F.coalesce(F.col(m) < 0, F.lit(False)) for m in MEASURES]),
        "del15_over_flights": F.coalesce(F.col("arr_del15") > F.col("arr_flights"), F.lit(False)),
        "cancelled_over_flights": F.coalesce(F.col("arr_cancelled") > F.col("arr_flights"), F.lit(False)),
        "fractional_flights": F.coalesce(F.col("arr_flights") != F.floor("arr_flights"), F.lit(False)),
        "all_measures_null": reduce(lambda a, b: a & b, [F.col(m).isNull() for m in MEASURES]),
    }
    counts = current.groupBy("year").agg(*[F.count(F.when(conds[r], 1)).alias(r) for r in RANGE_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in RANGE_RULES)
    return counts.select("year", F.expr(f"stack({len(RANGE_RULES)}, {pairs}) AS (rule, violations)"))


MEASURE_RANGE_VIOLATIONS_SQL = with_current(f"""
WITH f AS (
  SELECT year,
         ({' OR '.join(f'coalesce({m} < 0, false)' for m in MEASURES)}) AS negative_measure,
         coalesce(arr_del15 > arr_flights, false) AS del15_over_flights,
         coalesce(arr_cancelled > arr_flights, false) AS cancelled_over_flights,
         coalesce(arr_flights <> floor(arr_flights), false) AS fractional_flights,
         ({' AND '.join(f'{m} IS NULL' for m in MEASURES)}) AS all_measures_null
  FROM cur
)
SELECT year, rule, violations FROM (
  SELECT year, count(*) FILTER (WHERE negative_measure) AS negative_measure,
         count(*) FILTER (WHERE del15_over_flights) AS del15_over_flights,
         count(*) FILTER (WHERE cancelled_over_flights) AS cancelled_over_flights,
         count(*) FILTER (WHERE fractional_flights) AS fractional_flights,
         count(*) FILTER (WHERE all_measures_null) AS all_measures_null
  FROM f GROUP BY year
) UNPIVOT (violations FOR rule IN (negative_measure, del15_over_flights, cancelled_over_flights,
                                   fractional_flights, all_measures_null))
""")


# Extract delivery checks.


def extract_publication_lag(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per data month: first and last publication, extracts carrying it, and days of lag."""
    listed = listed_reports(reports, extracts)
    g = listed.groupBy("year", "month").agg(
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        F.countDistinct("extract_id").alias("extracts"),
    )
    next_month = F.add_months(month_start(), 1)
    micros_per_day = 86_400_000_000
    lag = F.floor(
        (F.unix_micros("first_published_at") - F.unix_date(next_month).cast("long") * micros_per_day) / micros_per_day
    )
    return g.withColumn("lag_days", lag.cast("int"))


EXTRACT_PUBLICATION_LAG_SQL = """
SELECT year, month, min(e.published_at) AS first_published_at, max(e.published_at) AS last_published_at,
       count(DISTINCT extract_id) AS extracts,
       CAST(floor((epoch_us(min(e.published_at)) - epoch_us(CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS DATE)::TIMESTAMP))
                  / 86400000000.0) AS INT) AS lag_days
FROM delay_reports d JOIN report_extracts e USING (extract_id)
GROUP BY year, month
"""


def extract_row_count_check(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """Per extract id: delivered rows against the row count the sender declared."""
    delivered = reports.groupBy("extract_id").agg(F.count(F.lit(1)).alias("delivered_rows"))
    declared = extracts.select("extract_id", "declared_rows", F.lit(True).alias("_listed"))
    j = delivered.join(declared, "extract_id", "full")
    delivered_rows = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("long")
    diff = delivered_rows - F.col("declared_rows")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(diff == 0, "match")
        .otherwise("mismatch")
    )
    return j.select(
        "extract_id", "declared_rows", delivered_rows.alias("delivered_rows"), diff.alias("diff"), status.alias("status")
    )


EXTRACT_ROW_COUNT_CHECK_SQL = """
WITH d AS (SELECT extract_id, count(*) AS n FROM delay_reports GROUP BY extract_id)
SELECT coalesce(d.extract_id, e.extract_id) AS extract_id, e.declared_rows,
       coalesce(d.n, 0) AS delivered_rows, coalesce(d.n, 0) - e.declared_rows AS diff,
       CASE WHEN e.extract_id IS NULL THEN 'unlisted' WHEN e.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(d.n, 0) = e.declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM d FULL JOIN report_extracts e ON d.extract_id = e.extract_id
"""


def report_restatements(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """Report keys delivered in two or more versions, with the first and current versions compared."""
    listed = listed_reports(reports, extracts)
    version = F.struct(*[F.col(m) for m in MEASURES])
    copy = [F.col("extract_id").alias("e"), *copy_order(MEASURES)]
    g = listed.groupBy(*REPORT_KEY).agg(
        F.countDistinct(version).cast("int").alias("versions"),
        F.min(F.struct("published_at", *copy)).alias("first"),
        F.min(F.struct(*newest_first(listed, VERSION), *copy)).alias("cur"),
    )
    changed = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(f"first.{m}").eqNullSafe(F.col(f"cur.{m}")), F.lit(m)) for m in MEASURES]),
            lambda x: x.isNotNull(),
        )
    )
    return g.where(F.col("versions") >= 2).select(
        *REPORT_KEY,
        "versions",
        F.col("first.e").alias("first_extract_id"),
        F.col("cur.e").alias("current_extract_id"),
        F.col("first.arr_flights").alias("first_arr_flights"),
        F.col("cur.arr_flights").alias("current_arr_flights"),
        changed.alias("changed_measures"),
    )


def late_report_rows(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """Report keys first delivered in an extract scheduled for a later month than their own."""
    sched = extracts.select("extract_id", "published_at", "period_month")
    listed = reports.select(*REPORT_KEY, "extract_id").join(sched, "extract_id")
    first = listed.groupBy(*REPORT_KEY).agg(
        F.min(F.struct(F.col("published_at"), F.col("extract_id"), F.col("period_month"))).alias("f")
    )
    months_late = (
        F.year("f.period_month") * 12 + F.month("f.period_month") - (F.col("year") * 12 + F.col("month"))
    ).cast("int")
    return (
        first.withColumn("months_late", months_late)
        .where(F.col("months_late") > 0)
        .select(
            *REPORT_KEY,
            F.col("f.extract_id").alias("first_extract_id"),
            F.col("f.period_month").alias("period_month"),
            "months_late",
        )
    )


LATE_REPORT_ROWS_SQL = """
SELECT year, month, carrier, airport, first_extract_id, period_month,
       CAST(year(period_month) * 12 + month(period_month) - (year * 12 + month) AS INT) AS months_late
FROM (
  SELECT year, month, carrier, airport,
         arg_min(d.extract_id, (e.published_at, d.extract_id)) AS first_extract_id,
         arg_min(e.period_month, (e.published_at, d.extract_id)) AS period_month
  FROM delay_reports d JOIN report_extracts e USING (extract_id)
  GROUP BY year, month, carrier, airport
) WHERE year(period_month) * 12 + month(period_month) - (year * 12 + month) > 0
"""


def duplicate_report_rows(reports: DataFrame) -> DataFrame:
    """Raw rows delivered more than once with identical content in all 22 columns.

    Few rows repeat, so they are counted after the shuffle, where a task holds its share of
    the keys, and not in a table of nearly all rows of an input split before it.
    """
    return (
        reports.repartition(*REPORT_KEY)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_REPORT_ROWS_SQL = f"""
SELECT {', '.join(RAW_COLUMNS)}, count(*) AS copies FROM delay_reports
GROUP BY ALL HAVING count(*) > 1
"""

# Validity rules of raw rows, in alphabetical order of their names.
QUALITY_RULES = [
    "all_measures_null",
    "bad_label",
    "bad_month",
    "del15_over_flights",
    "delay_sum_mismatch",
    "fractional_count",
    "negative_measure",
    "null_carrier_name",
    "over_width",
    "some_measures_null",
    "unlisted_extract",
]

# Measures that count whole flights or minutes.
WHOLE_MEASURES = ["arr_flights", "arr_del15", "arr_cancelled", "arr_diverted", "arr_delay", *CAUSE_DELAYS]


def quality_reasons(reports: DataFrame, extracts: DataFrame) -> DataFrame:
    """Every raw row with ``reasons``: the names of the validity rules it breaks, ascending."""
    listed = extracts.select(F.col("extract_id").alias("_eid")).distinct()
    rows = reports.join(listed, reports["extract_id"] == listed["_eid"], "left")
    nulls = [F.col(m).isNull() for m in MEASURES]
    n_null = reduce(add, [c.cast("int") for c in nulls])
    parses = label_parses("airport_name")
    over_width = parses & (
        (F.length(label_name("airport_name")) > 100)
        | (F.length(label_city("airport_name")) > 100)
        | (F.length(label_state("airport_name")) > 10)
    )
    all_six = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ["arr_delay", *CAUSE_DELAYS]])
    rules = {
        "all_measures_null": n_null == len(MEASURES),
        "bad_label": ~parses,
        "bad_month": ~F.col("month").between(1, 12),
        "del15_over_flights": F.col("arr_del15") > F.col("arr_flights"),
        "delay_sum_mismatch": all_six & (F.col("arr_delay") != reduce(add, [F.col(c) for c in CAUSE_DELAYS])),
        "fractional_count": _any([F.col(m) != F.floor(F.col(m)) for m in WHOLE_MEASURES]),
        "negative_measure": _any([F.col(m) < 0 for m in MEASURES]),
        "null_carrier_name": F.col("carrier_name").isNull(),
        "over_width": over_width,
        "some_measures_null": (n_null > 0) & (n_null < len(MEASURES)),
        "unlisted_extract": F.col("_eid").isNull(),
    }
    flags = [F.when(F.coalesce(rules[r], F.lit(False)), F.lit(r)) for r in QUALITY_RULES]
    return rows.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull())).drop("_eid")


def raw_quality_quarantine(reports: DataFrame, extracts: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined raw rows to tables of their own below ``path``; return both.

    Quarantined rows come with the rules that they break. Each table takes a pass over the raw
    rows that holds none of them, where one write parted by the verdict would sort them all.
    """
    checked = quality_reasons(reports, extracts)
    clean = write_table(checked.where(F.size("reasons") == 0).select(*reports.columns), f"{path}/clean")
    quarantined = write_table(checked.where(F.size("reasons") > 0), f"{path}/quarantined")
    return clean, quarantined.select(*REPORT_KEY, "extract_id", "reasons")


# Shape, preview and order of the raw table.


def raw_table_shape(reports: DataFrame) -> DataFrame:
    """Row and column counts of the raw reports table."""
    return reports.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_cols", F.lit(len(reports.columns)).cast("int"))


RAW_TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(22 AS INT) AS n_cols FROM delay_reports"


def preview_rows(reports: DataFrame, n: int = 5) -> DataFrame:
    """A few arbitrary raw rows for inspection."""
    return reports.limit(n)


def sorted_reports(reports: DataFrame) -> DataFrame:
    """All raw rows with ``pos`` 1..N in a total, reproducible order.

    The order is the natural key, then the extract id, then the remaining
    columns in table order, text in binary order and NULLs last. Positions come
    from ``sequence_ids``, so no task holds more than its range of rows.
    """
    rest = [c for c in RAW_COLUMNS if c not in REPORT_KEY and c != "extract_id"]
    order = [*REPORT_KEY, "extract_id", *rest]
    return sequence_ids(reports, order, id_col="pos").select(*RAW_COLUMNS, "pos")


SORTED_REPORTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY year, month, carrier, airport, extract_id,
  {', '.join(c + ' NULLS LAST' for c in RAW_COLUMNS if c not in REPORT_KEY and c != 'extract_id')}) AS pos
FROM delay_reports
"""


REPORT_RESTATEMENTS_SQL = f"""
WITH l AS (SELECT d.*, e.published_at FROM delay_reports d JOIN report_extracts e USING (extract_id)),
g AS (
  SELECT year, month, carrier, airport,
         count(DISTINCT ({', '.join(MEASURES)})) AS versions,
         arg_min(extract_id, (published_at, extract_id)) AS first_id,
         arg_max(extract_id, (published_at, extract_id)) AS cur_id
  FROM l GROUP BY year, month, carrier, airport
  HAVING count(DISTINCT ({', '.join(MEASURES)})) >= 2
),
v AS (SELECT DISTINCT ON (year, month, carrier, airport, extract_id) * FROM l
      ORDER BY year, month, carrier, airport, extract_id, {', '.join(MEASURES)})
SELECT g.year, g.month, g.carrier, g.airport, CAST(g.versions AS INT) AS versions,
       g.first_id AS first_extract_id, g.cur_id AS current_extract_id,
       f.arr_flights AS first_arr_flights, c.arr_flights AS current_arr_flights,
       list_sort(list_filter([{', '.join(f"CASE WHEN f.{m} IS DISTINCT FROM c.{m} THEN '{m}' END" for m in MEASURES)}],
                             lambda x: x IS NOT NULL)) AS changed_measures
FROM g
JOIN v f ON f.year = g.year AND f.month = g.month AND f.carrier = g.carrier AND f.airport = g.airport
        AND f.extract_id = g.first_id
JOIN v c ON c.year = g.year AND c.month = g.month AND c.carrier = g.carrier AND c.airport = g.airport
        AND c.extract_id = g.cur_id
"""

_RULE_SQL = {
    "all_measures_null": " AND ".join(f"{m} IS NULL" for m in MEASURES),
    "bad_label": "NOT coalesce(airport_name IS NOT NULL AND strpos(airport_name, ': ') > 0 "
    "AND strpos(split_part(airport_name, ': ', 1), ', ') > 0, false)",
    "bad_month": "month NOT BETWEEN 1 AND 12",
    "del15_over_flights": "arr_del15 > arr_flights",
    "delay_sum_mismatch": "arr_delay <> " + " + ".join(CAUSE_DELAYS),
    "fractional_count": " OR ".join(f"{m} <> floor({m})" for m in WHOLE_MEASURES),
    "negative_measure": " OR ".join(f"{m} < 0" for m in MEASURES),
    "null_carrier_name": "carrier_name IS NULL",
    "over_width": "airport_name IS NOT NULL AND strpos(airport_name, ': ') > 0 "
    "AND strpos(split_part(airport_name, ': ', 1), ', ') > 0 AND ("
    "length(split_part(airport_name, ': ', 2)) > 100 "
    "OR length(split_part(split_part(airport_name, ': ', 1), ', ', 1)) > 100 "
    "OR length(split_part(split_part(airport_name, ': ', 1), ', ', 2)) > 10)",
    "some_measures_null": "(" + " OR ".join(f"{m} IS NULL" for m in MEASURES) + ") AND NOT ("
    + " AND ".join(f"{m} IS NULL" for m in MEASURES) + ")",
    "unlisted_extract": "extract_id NOT IN (SELECT extract_id FROM report_extracts)",
}

RAW_QUALITY_QUARANTINE_SQL = f"""
SELECT year, month, carrier, airport, extract_id, reasons FROM (
  SELECT *, list_filter([{', '.join(f"CASE WHEN coalesce({_RULE_SQL[r]}, false) THEN '{r}' END" for r in QUALITY_RULES)}],
                        lambda x: x IS NOT NULL) AS reasons
  FROM delay_reports
) WHERE len(reasons) > 0
"""
