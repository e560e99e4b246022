"""Planning aids for dispatch: partner suggestions for new orders, and next month's demand.

Both learn from the months before ``TRAIN_BEFORE`` only, save what they learnt as tables, and are
judged on the month after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import is_assigned, is_status
from lastmile.operators.orders import order_creation
from lastmile.plans.models import SCORE_UNTIL, TRAIN_BEFORE, creation_features
from lastmile.session import stage

# What speaks for a partner: the value that orders share, its weight, and the number of orders at
# which an average gets half of that weight.
EVIDENCE = {
    "pin": (F.col, "PIN", 1.0, 5.0),
    "pin_and_hours": (lambda c: F.concat_ws("/", c, F.floor(F.hour("PendingAt") / 4)), "PIN", 0.3, 10.0),
    "merchant": (F.col, "Merchant", 0.3, 5.0),
    "area": (lambda c: F.substring(c, 1, 3), "PIN", 0.1, 5.0),
    "everywhere": (lambda c: F.lit("all"), "PIN", 0.001, 0.0),
}


def _between(start: str | None, end: str) -> Column:
    before = F.col("PendingAt") < F.lit(end).cast("timestamp_ntz")
    return before if start is None else before & (F.col("PendingAt") >= F.lit(start).cast("timestamp_ntz"))


def true_partners(ev: DataFrame) -> DataFrame:
    """Who accepted each order first; of several at one instant, the smallest ID."""
    accepted = ev.where(F.col("OrderID").isNotNull() & is_status("Accepted") & is_assigned() & F.col("Timestamp").isNotNull())
    return accepted.groupBy("OrderID").agg(F.min(F.struct("Timestamp", "PartnerID")).alias("_first")).select(
        "OrderID", F.col("_first.PartnerID").alias("Partner")
    )


def partner_evidence(orders: DataFrame, most: int = 20) -> DataFrame:
    """How strongly each shared value speaks for its ``most`` most frequent partners.

    One row for each kind of ``EVIDENCE`` and value, with an array of partners and weights.
    ``orders`` hold ``PIN``, ``Merchant``, ``PendingAt`` and ``Partner``.
    """
    values = F.array(*[F.struct(F.lit(k).alias("kind"), make(c).alias("value")) for k, (make, c, _, _) in EVIDENCE.items()])
    counts = orders.select(F.inline(values), "Partner").where("value is not null").groupBy("kind", "value", "Partner").agg(F.count("*").alias("n"))
    group = Window.partitionBy("kind", "value")
    counts = counts.withColumns({"total": F.sum("n").over(group), "rank": F.row_number().over(group.orderBy(F.desc("n"), "Partner"))})
    weight, half = (F.create_map(*[F.lit(x) for k, e in EVIDENCE.items() for x in (k, e[at])])[F.col("kind")] for at in (2, 3))
    found = F.struct("Partner", (weight * F.col("n") / (F.col("total") + half)).alias("weight"))
    return counts.where(F.col("rank") <= most).groupBy("kind", "value").agg(F.collect_list(found).alias("partners"))


def suggest_partners(orders: DataFrame, evidence: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` partners for whom most speaks, best first, for every order.

    Each order looks up what its PIN code, hours, merchant and area say and adds it up in its own
    row. Where nothing is known of them, the most frequent partners of all remain.
    """
    found = orders
    for kind, (make, column, _, _) in EVIDENCE.items():
        weights = F.map_from_entries("partners").alias(f"_by_{kind}")
        one = evidence.where(F.col("kind") == kind).select(F.col("value").alias(f"_{kind}"), weights)
        found = found.withColumn("_value", make(column)).join(one, F.col("_value") == F.col(f"_{kind}"), "left").drop("_value", f"_{kind}")
    said = [F.col(f"_by_{kind}") for kind in EVIDENCE]

    def total(partner: Column) -> Column:
        weight = sum((F.coalesce(by[partner], F.lit(0.0)) for by in said), F.lit(0.0))
        return F.struct((-weight).alias("weight"), partner.alias("PartnerID"))

    partners = F.array_distinct(F.concat(*[F.coalesce(F.map_keys(by), F.array().cast("array<string>")) for by in said]))
    best = F.slice(F.sort_array(F.transform(partners, total)), 1, count)
    ranked = found.select("OrderID", F.posexplode(best).alias("at", "_best"))
    return ranked.select("OrderID", (F.col("at") + 1).alias("Rank"), F.col("_best.PartnerID").alias("PartnerID"))


def dispatch_partner_suggestions(ev: DataFrame, model_path: str) -> tuple[DataFrame, dict[str, float]]:
    """Three partners for each order created in the month to plan, and how good they are.

    The evidence is saved to ``model_path`` for later orders. The second value has the share of
    orders whose true partner is among the suggestions (``hit_share``), and the share reached by
    always suggesting the three most frequent partners of earlier months (``frequent_share``).
    """
    orders = stage(creation_features(ev).join(true_partners(ev), "OrderID", "left"), "dispatch-orders")
    earlier = orders.where(_between(None, TRAIN_BEFORE) & F.col("Partner").isNotNull())
    partner_evidence(earlier).write.parquet(model_path)
    evidence = ev.sparkSession.read.parquet(model_path)
    new = orders.where(_between(TRAIN_BEFORE, SCORE_UNTIL))
    suggested = stage(suggest_partners(new, evidence), "partner-suggestions")
    judged = new.where("Partner is not null").select("OrderID", "Partner")
    hits = judged.join(suggested, "OrderID").where("Partner = PartnerID").count()
    frequent = [p for p, _ in earlier.groupBy("Partner").count().orderBy(F.desc("count"), "Partner").limit(3).collect()]
    n, usual = judged.agg(F.count("*"), F.count_if(F.col("Partner").isin(frequent))).first()
    return suggested, {"hit_share": hits / max(n, 1), "frequent_share": usual / max(n, 1)}


def daily_orders(ev: DataFrame) -> DataFrame:
    """Orders created per PIN code of six digits (outer white space removed) and day."""
    pin = F.regexp_replace("PINCode", r"(?U)^\s+|\s+\z", "")
    created = order_creation(ev).select("OrderID", pin.alias("PINCode"), F.to_date("PendingAt").alias("Day"))
    return created.where(F.col("PINCode").rlike(r"^[0-9]{6}\z")).distinct().groupBy("PINCode", "Day").agg(F.count("*").alias("Orders"))


def fit_demand(daily: DataFrame, until: str, half_life: float = 80.0, prior_days: float = 60.0) -> DataFrame:
    """Expected orders per PIN code and weekday (1: Sunday) after ``until``, for all PIN codes at once.

    A PIN code's level is its mean over all days of the log, in which a day counts half as much as
    one ``half_life`` days later. Its weekdays deviate from that as they did before, drawn towards
    the weekdays of all PIN codes, which weigh as much as ``prior_days`` orders.
    """
    age = F.date_diff(F.lit(until).cast("date"), "Day")
    weight, weekday = F.pow(F.lit(0.5), age / half_life), F.dayofweek("Day").alias("Weekday")
    days = daily.agg(F.min("Day").alias("a")).select(F.explode(F.sequence("a", F.date_sub(F.lit(until).cast("date"), 1))).alias("Day"))
    days = days.groupBy(weekday).agg(F.sum(weight).alias("days"))
    sums = daily.groupBy("PINCode", weekday).agg(F.sum(weight * F.col("Orders")).alias("orders"))
    everywhere = Window.partitionBy(F.lit(1))  # over seven rows
    usual = sums.groupBy("Weekday").agg(F.sum("orders").alias("all")).join(days, "Weekday", "right")
    usual = usual.select(
        "Weekday", "days", F.sum("days").over(everywhere).alias("all_days"),
        (F.coalesce("all", F.lit(0)) / F.col("days") / (F.sum("all").over(everywhere) / F.sum("days").over(everywhere))).alias("usual"),
    )
    levels = sums.groupBy("PINCode").agg(F.sum("orders").alias("total"))
    grid = levels.join(F.broadcast(usual)).join(sums, ["PINCode", "Weekday"], "left")  # seven rows for each PIN code
    level = F.col("total") / F.col("all_days")
    own = F.coalesce("orders", F.lit(0)) / F.col("days") / level
    factor = (own * F.col("total") + F.col("usual") * prior_days * 7) / (F.col("total") + prior_days * 7)
    return grid.select("PINCode", "Weekday", (level * factor).alias("ExpectedOrders"))


def pin_demand_forecast(ev: DataFrame, model_path: str) -> tuple[DataFrame, dict[str, float]]:
    """Orders to expect per PIN code on every day of the month to plan, and the squared errors.

    Only events before that month are used. The model is saved to ``model_path``. Errors are summed
    over all rows, for the forecast and for repeating the count of the last same weekday before.
    """
    start, end = (F.lit(t).cast("date") for t in (TRAIN_BEFORE[:10], SCORE_UNTIL[:10]))
    before = stage(daily_orders(ev.where(F.col("Timestamp") < F.lit(TRAIN_BEFORE).cast("timestamp_ntz"))), "daily-orders")
    fit_demand(before, TRAIN_BEFORE[:10]).write.parquet(model_path)
    model = ev.sparkSession.read.parquet(model_path)
    days = ev.sparkSession.range(1).select(F.explode(F.sequence(start, F.date_sub(end, 1))).alias("ForecastDate"))
    days = days.withColumn("Weekday", F.dayofweek("ForecastDate"))
    forecast = model.join(F.broadcast(days), "Weekday").select("PINCode", "ForecastDate", "ExpectedOrders")
    last_week = before.where(F.col("Day") >= F.date_sub(start, 7)).select("PINCode", F.dayofweek("Day").alias("Weekday"), F.col("Orders").alias("last"))
    true = daily_orders(ev).where(F.col("Day").between(start, F.date_sub(end, 1))).withColumnRenamed("Day", "ForecastDate")
    judged = forecast.withColumn("Weekday", F.dayofweek("ForecastDate")).join(true, ["PINCode", "ForecastDate"], "left")
    judged = judged.join(last_week, ["PINCode", "Weekday"], "left").fillna(0, ["Orders", "last"])
    errors = judged.agg(*[F.sum(F.pow(F.col(c) - F.col("Orders"), 2)) for c in ("ExpectedOrders", "last")]).first()
    return forecast, dict(zip(("squared_error", "last_week_squared_error"), (e or 0.0 for e in errors), strict=True))
