"""The heat and health vulnerability index, derived from raw tables.

Modules (each a mean of percent ranks, then ranked again):

* heat burden      -- extreme heat days and heat-related ambulance rate;
* sensitivity      -- six adult health conditions flagged at high rank;
* sociodemographic -- ten social indicators;
* environment      -- seven built and natural environment indicators;
* overall          -- the mean of the four module ranks, ranked.

Index rows are the indicator sheet's rows, one per GEOID10 (zone and
state); zone-level inputs join on the five-digit zone code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridrisk.functions.keys import zone_key_from_number
from gridrisk.operators.ranking import (
    approx_percent_rank,
    percent_rank_columns,
    percent_rank_tables,
    present,
    rank_class,
)
from gridrisk.plans.ems import activation_counts
from gridrisk.sources.tables import COUNT_PAIRS, HEALTH_MEASURES, PERCENT_MEASURES, read_table

# Short names of the six health measures in index variables, in release order.
HEALTH_SHORT = {"CHD": "CHD", "OBESITY": "OBS", "DIABETES": "DIABETES", "COPD": "COPD",
                "CASTHMA": "ASTHMA", "MHLTH": "MNTLH"}
# Rank at or above which a health condition is flagged (as published, not 2/3).
HIGH_RANK_CUT = 0.6666
# Air-quality standards: 8-hour ozone (ppb) and 24-hour fine particles (ug/m3).
OZONE_LIMIT_PPB = 70.0
PM25_LIMIT_UGM3 = 35.0
INDEX_YEARS = (2021, 2022, 2023)
# Ambulance activations at or below this count make a low year.
LOW_EMS_CAP = 10


def high_rank_flag(pr: Column) -> Column:
    """1 when a percent rank reaches the high-rank cut, 0 below it, null when missing."""
    return F.when(pr.isNotNull(), (pr >= HIGH_RANK_CUT).cast("int"))


def row_mean(cols: list[Column]) -> tuple[Column, Column]:
    """Mean of the non-null values among ``cols`` (null if none) and their count."""
    arr = F.array_compact(F.array(*cols))
    n = F.size(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / n), n


def index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Indicator sheet rows, one per GEOID10, with the five-digit zone_id."""
    ind = read_table(spark, root, "zone_indicators").dropDuplicates(["GEOID10"])
    return ind.withColumn("zone_id", zone_key_from_number(F.col("ZCTA")))


def index_zones(spark: SparkSession, root: str) -> DataFrame:
    """Distinct five-digit zones of the sheet with their summed population."""
    return index_rows(spark, root).filter(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        F.sum("POP").alias("pop"))


def _rate(num: str, den: str) -> Column:
    d = F.col(den)
    return F.when(F.col(num).isNotNull() & d.isNotNull() & (d != 0),
                  F.col(num).cast("double") / d.cast("double") * F.lit(100.0))


def with_rates(df: DataFrame) -> DataFrame:
    """Adds P_POV, P_ISO, P_ODW and P_RENT from their count pairs."""
    return df.select("*", *[_rate(n, u).alias(f"P_{n}") for n, u in COUNT_PAIRS])


def rate_per_100(spark: SparkSession, root: str) -> DataFrame:
    """Percent indicators derived from count pairs, per index row."""
    return with_rates(index_rows(spark, root)).select(
        "GEOID10", "zone_id", *[f"P_{n}" for n, _ in COUNT_PAIRS])


def percent_rank_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Percent rank of every raw percent indicator across index rows."""
    rows = index_rows(spark, root)
    ranked = percent_rank_columns(rows, ["GEOID10"], {c: "PR_" + c[2:] for c in PERCENT_MEASURES})
    return ranked.select("GEOID10", "zone_id", *["PR_" + c[2:] for c in PERCENT_MEASURES])


def quartile_class(spark: SparkSession, root: str) -> DataFrame:
    """Rank classes 1-4 of the 65+, poverty and uninsured indicators (ties share a class)."""
    rows = with_rates(index_rows(spark, root))
    ranked = percent_rank_columns(rows, ["GEOID10"], {"P_AGE65": "PR_AGE65", "P_POV": "PR_POV",
                                                      "P_UNINSUR": "PR_UNINSUR"})
    return ranked.select("GEOID10", *[rank_class(F.col(f"PR_{x}")).alias(f"Q_{x}")
                                      for x in ("AGE65", "POV", "UNINSUR")])


def approx_indicator_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based percent ranks (absolute error about 0.001) for very many zones."""
    rows = index_rows(spark, root).select("GEOID10", "P_AGE65", "P_UNINSUR", "P_NOVEH")
    for col in ("P_AGE65", "P_UNINSUR", "P_NOVEH"):
        rows = approx_percent_rank(rows, col, "APR_" + col[2:])
    return rows.select("GEOID10", "APR_AGE65", "APR_UNINSUR", "APR_NOVEH")


SOCIODEM_MEMBERS = ["UNINSUR", "POV", "UNEMP", "NOHSDP", "ISO", "ELP", "DISABL", "ODW", "AGE65", "AGE5"]
SOCIODEM_RANKS = {f"P_{m}": f"PR_{m}" for m in SOCIODEM_MEMBERS}


def sociodemographic_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean of ten sociodemographic ranks per index row, and its rank."""
    rows = with_rates(index_rows(spark, root))
    ranked = percent_rank_columns(rows, ["GEOID10"], SOCIODEM_RANKS)
    score, members = row_mean([F.col(c) for c in SOCIODEM_RANKS.values()])
    scored = ranked.select("GEOID10", "zone_id", score.alias("SOCIODEM_SCORE"), members.alias("members"))
    out = percent_rank_columns(scored, ["GEOID10"], {"SOCIODEM_SCORE": "SOCIODEM_RANK"})
    return out.select("GEOID10", "zone_id", "SOCIODEM_SCORE", "SOCIODEM_RANK", "members")


# ---------------------------------------------------------------- health (sensitivity)


def release_backfill_frame(health: DataFrame) -> DataFrame:
    """Newest release's value of each measure per zone, else the older one."""
    aggs = []
    for m in HEALTH_MEASURES:
        v = F.col(f"{m}_CrudePrev")
        year = F.when(present(v), F.col("release_year"))
        aggs.append(F.max_by(F.when(present(v), v), year).alias(f"P_{HEALTH_SHORT[m]}"))
        aggs.append(F.max(year).alias(f"{m}_year"))
    return health.groupBy("zcta5").agg(*aggs)


def release_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Two health releases per zone combined, the older filling gaps of the newer."""
    out = release_backfill_frame(read_table(spark, root, "health_prevalence"))
    return out.select("zcta5", *[f"P_{HEALTH_SHORT[m]}" for m in HEALTH_MEASURES],
                      *[F.col(f"{m}_year").cast("int").alias(f"{m}_year") for m in HEALTH_MEASURES])


HEALTH_RANKS = {f"P_{HEALTH_SHORT[m]}": f"PR_{HEALTH_SHORT[m]}" for m in HEALTH_MEASURES}


def _health_flags(spark: SparkSession, root: str) -> DataFrame:
    vals = release_backfill_frame(read_table(spark, root, "health_prevalence"))
    ranked = percent_rank_columns(vals, ["zcta5"], HEALTH_RANKS)
    flags = [high_rank_flag(F.col(pr)).alias("F_" + pr[3:]) for pr in HEALTH_RANKS.values()]
    return ranked.select("zcta5", *HEALTH_RANKS.values(), *flags)


def _high_rank_count() -> Column:
    """How many of a zone's health conditions rank high; null if one has no rank."""
    count = F.lit(0)
    for pr in HEALTH_RANKS.values():
        count = count + high_rank_flag(F.col(pr))
    return count


def rank_flags(spark: SparkSession, root: str) -> DataFrame:
    """Flags for zones ranking high on each of six health conditions."""
    return _health_flags(spark, root)


def sensitivity_score(spark: SparkSession, root: str) -> DataFrame:
    """Count of high-ranking conditions, scaled to a score and ranked."""
    f = _health_flags(spark, root)
    scored = f.select("zcta5", _high_rank_count().alias("F_SEN_COUNT")).withColumn(
        "SEN_SCORE", F.col("F_SEN_COUNT") * F.lit(1.0 / 6.0))
    out = percent_rank_columns(scored, ["zcta5"], {"SEN_SCORE": "SEN_RANK"})
    return out.select("zcta5", "F_SEN_COUNT", "SEN_SCORE", "SEN_RANK")


# ---------------------------------------------------------------- climate


def interpolated_quantile(df: DataFrame, value: str, by: list[str], q: float) -> DataFrame:
    """by..., quantile, n: linear interpolation between order statistics at ``q * (n - 1)``.

    Works on value counts (a combinable aggregate) and a running count per
    group, so memory follows distinct values, not rows.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_k"))
    run = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(*by, value, "_k", F.sum("_k").over(run).alias("_upto"),
                           F.sum("_k").over(Window.partitionBy(*by)).alias("n"))
    pos = F.lit(float(q)) * (F.col("n") - 1).cast("double")
    lo, hi = F.floor(pos), F.ceil(pos)
    first, last = F.col("_upto") - F.col("_k"), F.col("_upto") - 1

    def at(rank):
        return F.min(F.when((first <= rank) & (rank <= last), F.col(value)))

    g = ranked.groupBy(*by, "n").agg(at(lo).alias("_lo"), at(hi).alias("_hi"), F.first(pos).alias("_pos"))
    p, lo_i, hi_i = F.col("_pos"), F.floor(F.col("_pos")), F.ceil(F.col("_pos"))
    interp = (hi_i - p) * F.col("_lo") + (p - lo_i) * F.col("_hi")
    return g.select(*by, F.when(lo_i == hi_i, F.col("_lo")).otherwise(interp).alias("quantile"),
                    F.col("n").cast("long").alias("n"))


def clean_climate(spark: SparkSession, root: str) -> DataFrame:
    """Daily readings with exact repeats removed (one row per zone and day)."""
    return read_table(spark, root, "zone_daily_climate").dropDuplicates(["ZCTA", "obs_date"])


def extreme_heat_days(spark: SparkSession, root: str) -> DataFrame:
    """Days above each zone's own 95th percentile of daily maximum temperature."""
    daily = clean_climate(spark, root).filter(present(F.col("tmax_c")))
    q = interpolated_quantile(daily, "tmax_c", ["ZCTA"], 0.95).select(
        "ZCTA", F.col("quantile").alias("threshold"), F.col("n").alias("days"))
    hot = daily.join(q, "ZCTA").groupBy("ZCTA", "threshold", "days").agg(
        F.count_distinct(F.when(F.col("tmax_c") > F.col("threshold"), F.col("obs_date"))).alias("P_NEHD"))
    return hot.select("ZCTA", F.col("P_NEHD").cast("long"), "threshold", F.col("days").cast("long"))


def exceedance_day_mean(spark: SparkSession, root: str, ozone_limit: float = OZONE_LIMIT_PPB,
                        pm25_limit: float = PM25_LIMIT_UGM3, years=INDEX_YEARS) -> DataFrame:
    """Mean yearly count of days above the ozone and fine-particle standards."""
    daily = clean_climate(spark, root)
    in_years = F.year("obs_date").isin(*years)
    return daily.groupBy("ZCTA").agg(
        (F.count_if(in_years & (F.col("ozone_8h_ppb") > ozone_limit)) / F.lit(float(len(years))))
        .alias("P_OZONE"),
        (F.count_if(in_years & (F.col("pm25_24h_ugm3") > pm25_limit)) / F.lit(float(len(years))))
        .alias("P_PM25"),
    )


ENVIRONMENT_RANKS = {f"P_{m}": f"PR_{m}" for m in ("IMPERV", "TREEC", "NOVEH", "MOBILE", "RENT", "OZONE", "PM25")}


def _rows_with_air(spark: SparkSession, root: str) -> DataFrame:
    air = exceedance_day_mean(spark, root).withColumnRenamed("ZCTA", "zone_id")
    return with_rates(index_rows(spark, root)).join(air, "zone_id", "left")


def environment_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean of seven environment ranks per index row, and its rank."""
    ranked = percent_rank_columns(_rows_with_air(spark, root), ["GEOID10"], ENVIRONMENT_RANKS)
    score, _ = row_mean([F.col(c) for c in ENVIRONMENT_RANKS.values()])
    scored = ranked.select("GEOID10", "zone_id", score.alias("NBE_SCORE"))
    out = percent_rank_columns(scored, ["GEOID10"], {"NBE_SCORE": "NBE_RANK"})
    return out.select("GEOID10", "zone_id", "NBE_SCORE", "NBE_RANK")


# ---------------------------------------------------------------- ambulance activations


def _zone_activations(spark: SparkSession, root: str) -> DataFrame:
    counts = activation_counts(spark, root).filter(F.col("year").isin(*INDEX_YEARS))
    return counts.groupBy("zone_id").agg(F.sum("activations").alias("activations"))


def low_ems_flag(spark: SparkSession, root: str) -> DataFrame:
    """Zones with at most ten activations in two or more of the three years."""
    zones = index_zones(spark, root).select("zone_id")
    counts = activation_counts(spark, root).filter(F.col("year").isin(*INDEX_YEARS))
    per_zone = counts.groupBy("zone_id").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("activations"))).alias(f"y{y}") for y in INDEX_YEARS])
    joined = zones.join(per_zone, "zone_id", "left")
    low = None
    for y in INDEX_YEARS:
        term = (F.coalesce(F.col(f"y{y}"), F.lit(0)) <= LOW_EMS_CAP).cast("int")
        low = term if low is None else low + term
    return joined.select("zone_id", low.alias("low_years")).withColumn(
        "LOW_EMS", (F.col("low_years") >= 2).cast("int"))


def _activation_rates(spark: SparkSession, root: str) -> DataFrame:
    zones = index_zones(spark, root)
    acts = _zone_activations(spark, root)
    return zones.join(acts, "zone_id", "left").select(
        "zone_id",
        F.when(F.col("pop").isNotNull() & (F.col("pop") != 0),
               F.coalesce(F.col("activations"), F.lit(0)) / F.col("pop") * F.lit(1000.0)).alias("rate"))


def _hri(spark: SparkSession, root: str) -> DataFrame:
    return percent_rank_columns(_activation_rates(spark, root), ["zone_id"], {"rate": "PR_HRI"})


def hri_rank(spark: SparkSession, root: str) -> DataFrame:
    """Heat-related ambulance activations per 1,000 residents, ranked and classed."""
    r = _hri(spark, root)
    return r.select("zone_id", "rate", "PR_HRI", rank_class(F.col("PR_HRI")).alias("F_HRI"))


def heat_burden_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the extreme-heat-day rank and the ambulance rank, and its rank."""
    zones = index_zones(spark, root).select("zone_id")
    nehd = extreme_heat_days(spark, root).select(F.col("ZCTA").alias("zone_id"), "P_NEHD")
    with_nehd = zones.join(nehd, "zone_id", "left")
    ranked = percent_rank_columns(with_nehd, ["zone_id"], {"P_NEHD": "PR_NEHD"})
    hri = _hri(spark, root).select("zone_id", "PR_HRI")
    both = ranked.join(hri, "zone_id", "left")
    score, _ = row_mean([F.col("PR_NEHD"), F.col("PR_HRI")])
    scored = both.select("zone_id", "PR_NEHD", "PR_HRI", score.alias("HHB_SCORE"))
    out = percent_rank_columns(scored, ["zone_id"], {"HHB_SCORE": "HHB_RANK"})
    return out.select("zone_id", "PR_NEHD", "PR_HRI", "HHB_SCORE", "HHB_RANK")


def composite_index(spark: SparkSession, root: str) -> DataFrame:
    """Overall vulnerability: mean of the four module ranks, ranked across index rows.

    The modules are independent of each other, so all their members are
    ranked in one pass, then all module scores, then the overall score.
    """
    heat = _activation_rates(spark, root).join(
        extreme_heat_days(spark, root).select(F.col("ZCTA").alias("zone_id"), "P_NEHD"), "zone_id", "left")
    health = release_backfill_frame(read_table(spark, root, "health_prevalence")).filter(F.col("zcta5").isNotNull())
    rows, zones, conditions = percent_rank_tables([
        (_rows_with_air(spark, root), "GEOID10", SOCIODEM_RANKS | ENVIRONMENT_RANKS),
        (heat, "zone_id", {"P_NEHD": "PR_NEHD", "rate": "PR_HRI"}),
        (health, "zcta5", HEALTH_RANKS)])

    social, built, burden = (row_mean([F.col(c) for c in ranks])[0] for ranks in (
        SOCIODEM_RANKS.values(), ENVIRONMENT_RANKS.values(), ("PR_NEHD", "PR_HRI")))
    rows, zones, conditions = percent_rank_tables([
        (rows.select("GEOID10", social.alias("social"), built.alias("built")), "GEOID10",
         {"social": "SOCIODEM_RANK", "built": "NBE_RANK"}),
        (zones.select("zone_id", burden.alias("burden")), "zone_id", {"burden": "HHB_RANK"}),
        (conditions.select("zcta5", _high_rank_count().alias("high")), "zcta5", {"high": "SEN_RANK"})])

    score, modules = row_mean([F.col(c) for c in ("HHB_RANK", "SEN_RANK", "SOCIODEM_RANK", "NBE_RANK")])
    scored = index_rows(spark, root).select("GEOID10", "zone_id").join(rows, "GEOID10", "left").join(
        zones, "zone_id", "left").join(conditions.withColumnRenamed("zcta5", "zone_id"), "zone_id", "left").select(
        "GEOID10", "zone_id", score.alias("OVERALL_SCORE"), modules.alias("modules"))
    out = percent_rank_columns(scored, ["GEOID10"], {"OVERALL_SCORE": "OVERALL_RANK"})
    return out.select("GEOID10", "zone_id", "OVERALL_SCORE", "OVERALL_RANK", "modules")


def multi_state_flag(spark: SparkSession, root: str) -> DataFrame:
    """Zones whose indicator rows name more than one state."""
    ind = read_table(spark, root, "zone_indicators").withColumn("zone_id", zone_key_from_number(F.col("ZCTA")))
    return ind.groupBy("zone_id").agg(F.count_distinct(F.trim("STATEFP10")).alias("states")).withColumn(
        "MULTI_STATE", (F.col("states") > 1).cast("int"))


# Reference SQL (DuckDB) for jobs that SQL states directly, used to test them.
_ZONE_ID_SQL = "CASE WHEN ZCTA BETWEEN 0 AND 99999 THEN lpad(CAST(ZCTA AS VARCHAR), 5, '0') END"

RATE_PER_100_SQL = f"""
SELECT GEOID10, {_ZONE_ID_SQL} AS zone_id,
  CASE WHEN POV_UNIVERSE <> 0 THEN POV::DOUBLE / POV_UNIVERSE::DOUBLE * 100 END AS P_POV,
  CASE WHEN ISO_UNIVERSE <> 0 THEN ISO::DOUBLE / ISO_UNIVERSE::DOUBLE * 100 END AS P_ISO,
  CASE WHEN ODW_UNIVERSE <> 0 THEN ODW::DOUBLE / ODW_UNIVERSE::DOUBLE * 100 END AS P_ODW,
  CASE WHEN RENT_UNIVERSE <> 0 THEN RENT::DOUBLE / RENT_UNIVERSE::DOUBLE * 100 END AS P_RENT
FROM (SELECT DISTINCT ON (GEOID10) * FROM zone_indicators)
"""

MULTI_STATE_FLAG_SQL = f"""
SELECT zone_id, count(DISTINCT trim(STATEFP10)) AS states,
       CASE WHEN count(DISTINCT trim(STATEFP10)) > 1 THEN 1 ELSE 0 END AS MULTI_STATE
FROM (SELECT {_ZONE_ID_SQL} AS zone_id, STATEFP10 FROM zone_indicators)
GROUP BY zone_id
"""

EXCEEDANCE_DAY_MEAN_SQL = """
SELECT ZCTA,
  count(*) FILTER (WHERE year(obs_date) IN (2021, 2022, 2023) AND ozone_8h_ppb > 70) / 3.0 AS P_OZONE,
  count(*) FILTER (WHERE year(obs_date) IN (2021, 2022, 2023) AND pm25_24h_ugm3 > 35) / 3.0 AS P_PM25
FROM (SELECT DISTINCT ON (ZCTA, obs_date) * FROM zone_daily_climate)
GROUP BY ZCTA
"""

EXTREME_HEAT_DAYS_SQL = """
WITH d AS (
  SELECT DISTINCT ON (ZCTA, obs_date) * FROM zone_daily_climate
  WHERE tmax_c IS NOT NULL AND NOT isnan(tmax_c)
), q AS (
  SELECT ZCTA, quantile_cont(tmax_c, 0.95) AS threshold, count(*) AS days FROM d GROUP BY ZCTA
)
SELECT q.ZCTA, count(DISTINCT CASE WHEN d.tmax_c > q.threshold THEN d.obs_date END) AS P_NEHD,
       q.threshold, q.days
FROM q JOIN d ON d.ZCTA = q.ZCTA
GROUP BY q.ZCTA, q.threshold, q.days
"""

RELEASE_BACKFILL_SQL = "SELECT zcta5, " + ", ".join(
    [f"arg_max({m}_CrudePrev, release_year) FILTER (WHERE {m}_CrudePrev IS NOT NULL AND NOT isnan({m}_CrudePrev))"
     f" AS P_{HEALTH_SHORT[m]}" for m in HEALTH_MEASURES]
    + [f"max(release_year) FILTER (WHERE {m}_CrudePrev IS NOT NULL AND NOT isnan({m}_CrudePrev)) AS {m}_year"
       for m in HEALTH_MEASURES]
) + " FROM health_prevalence GROUP BY zcta5"
