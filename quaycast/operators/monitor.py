"""Monitoring of the feed and of plans: grid gaps, cost coverage, allocation totals and input drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaycast.operators.curate import latest_version
from quaycast.operators.joins import sized
from quaycast.operators.rules import DEFAULT_BOUNDS, constraint_error, rule_in_force

_DAY = 86_400_000_000
#: Value ranges that each group's values are split into, so that no task holds a whole group.
VALUE_RANGES = 100


def _micros(column: str):
    return F.unix_micros(F.col(column).cast("timestamp"))


def grid_gaps(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Per unit and day: grid points, those without a reading within half a step, and their share.

    The grid starts at a unit's first reading and ends with its last. Points per day follow from the
    step; only the points that readings cover are counted row by row.
    """
    span = readings.groupBy("unit_id").agg(F.min(_micros("ts")).alias("first"), F.max(_micros("ts")).alias("last"))
    step = units.where("step_minutes >= 1").select("unit_id", (F.col("step_minutes").cast("long") * 60_000_000).alias("step"))
    grid = span.join(sized(step), "unit_id").withColumn("final", F.expr("(last - first) div step"))

    day_of = lambda micros: F.floor(micros / _DAY)
    days = grid.withColumn("day", F.explode(F.sequence(day_of(F.col("first")), day_of(F.expr("first + final * step")))))
    until = lambda day: f"least(final + 1, greatest(0, ({day} * {_DAY} - first + step - 1) div step))"
    expected = days.select("unit_id", "day", F.expr(f"{until('(day + 1)')} - {until('day')}").alias("expected_points"))

    near = readings.select("unit_id", _micros("ts").alias("at")).join(sized(grid), "unit_id").withColumn("away", F.expr("at - first"))
    points = near.withColumn("point", F.explode(F.expr(
        "sequence((2 * away + step - 1) div (2 * step), (2 * away + step) div (2 * step))"))).where("point <= final")
    covered = points.groupBy("unit_id", day_of(F.expr("first + point * step")).alias("day")).agg(F.count_distinct("point").alias("covered"))
    missing = F.col("expected_points") - F.coalesce("covered", F.lit(0))
    return expected.where("expected_points > 0").join(covered, ["unit_id", "day"], "left").select(
        "unit_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "expected_points",
        missing.alias("missing_points"), (missing / F.col("expected_points")).alias("missing_share"))


def horizon_hours(requests: DataFrame) -> DataFrame:
    """One row per valid request and hour of its horizon, from the hour of the request on."""
    first = F.date_trunc("hour", "requested_at").cast("timestamp_ntz")
    return requests.withColumn("hour", F.explode(F.sequence(F.lit(0), F.col("horizon_hours") - 1))).withColumn(
        "hour_start", first + F.make_dt_interval(hours=F.col("hour")))


def cost_coverage(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Hours of each valid request's horizon that have a usable cost forecast, and their share."""
    priced = forecasts.where("action_cost is not null and not isnan(action_cost)").select("unit_id", "hour_start").distinct()
    hours = horizon_hours(requests.select("request_id", "unit_id", "requested_at", "horizon_hours"))
    met = hours.join(priced.withColumn("priced", F.lit(1)), ["unit_id", "hour_start"], "left")
    return met.groupBy("request_id", "unit_id", "horizon_hours").agg(F.count("priced").alias("hours_covered")).withColumn(
        "coverage", F.col("hours_covered") / F.col("horizon_hours"))


def allocation_totals(requests: DataFrame, units: DataFrame, rules: DataFrame) -> DataFrame:
    """Allocation that valid requests ask for per terminal and hour, against the terminal's limit.

    A request asks for its current allocation within the bounds in force; of several requests of a
    unit for one hour the latest counts.
    """
    bounded = rule_in_force(requests, units, rules).where("terminal_id is not null").withColumn(
        "allocation", F.expr("least(greatest(a0, min_allocation), max_allocation)"))
    hours = horizon_hours(bounded.select("request_id", "unit_id", "terminal_id", "requested_at", "horizon_hours", "allocation"))
    current = latest_version(hours, ["unit_id", "hour_start"], [F.desc("requested_at"), F.desc("request_id")])
    totals = current.groupBy("terminal_id", "hour_start").agg(F.count(F.lit(1)).alias("n_units"), F.sum("allocation").alias("total_allocation"))

    rule = rules.select([F.col(c).alias(f"rule_{c}") for c in rules.columns])
    known = totals.join(sized(rule), F.expr("terminal_id = rule_terminal_id and rule_valid_from <= hour_start"), "left")
    known = latest_version(known, ["terminal_id", "hour_start"], [F.desc_nulls_last("rule_valid_from"), F.desc_nulls_last("rule_rule_id")])
    limit = F.when(constraint_error("rule_").isNull(), F.col("rule_resource_limit_per_hour")).otherwise(
        DEFAULT_BOUNDS["resource_limit_per_hour"])
    return known.select("terminal_id", "hour_start", "n_units", "total_allocation", limit.alias("resource_limit_per_hour"),
                        (F.col("total_allocation") > limit + 1e-6).alias("over_limit"))


def input_drift(split_readings: DataFrame, measures) -> DataFrame:
    """How far each measure's test values have moved from its train values, per terminal.

    ``distance`` is the largest difference between the two cumulative distributions (the
    Kolmogorov-Smirnov statistic), ``share_outside`` the share of test values beyond the train range. Running
    counts are taken within value ranges and start from the totals of the ranges before, so a
    terminal that holds much of the data spreads over many tasks; the ranges do not affect the result.
    """
    group = ["terminal_id", "measure"]
    values = split_readings.where("split != 'validation'").select("terminal_id", "split", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("m")).select("terminal_id", "split", "m.*")
    counts = values.where("value is not null").groupBy(*group, "value").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")).checkpoint()
    cuts = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    whole = counts.groupBy(*group).agg(
        F.sum("train").alias("n_train"), F.sum("test").alias("n_test"), F.percentile_approx("value", cuts).alias("cuts"),
        F.min(F.when(F.col("train") > 0, F.col("value"))).alias("least"), F.max(F.when(F.col("train") > 0, F.col("value"))).alias("most"))
    placed = counts.join(sized(whole.where("n_train > 0 and n_test > 0")), group).withColumn(
        "range", F.expr("size(filter(cuts, c -> c < value))")).drop("cuts")

    earlier = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*group, "range").agg(F.sum("train").alias("a"), F.sum("test").alias("b")).select(
        *group, "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    running = Window.partitionBy(*group, "range").orderBy("value")
    share = lambda part, start: (F.col(start) + F.sum(part).over(running)) / F.col(f"n_{part}")
    gaps = placed.join(before, [*group, "range"]).withColumn("gap", F.abs(share("train", "a_before") - share("test", "b_before")))
    return gaps.groupBy(*group, "n_train", "n_test").agg(
        F.max("gap").alias("distance"),
        (F.sum(F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("most")), F.col("test")).otherwise(0))
         / F.first("n_test")).alias("share_outside"))
