"""Where partners work: how fast each travels there, and zones that they rarely leave."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import at_status, is_assigned, is_status
from lastmile.session import stage

SHRINKAGE = 10.0
"""Weight of the squared effects: a partner needs about as many trips to be judged by half of what they show."""
FIRST_PIN = 25
"""Place of the first PIN code among the shared effects, behind the constant and 24 hours."""
LARGEST_ZONE = 0.25
"""Largest share of all servings that one zone may hold."""


def trips(ev: DataFrame) -> DataFrame:
    """Each order's way from its first pick-up to its first arrival at a door, where that took time.

    Partner and PIN code are those of the arrival; of several at one instant, the smallest count.
    """
    arrived = is_status("ArrivedatDoorStep") & F.col("Timestamp").isNotNull() & is_assigned() & is_assigned("PINCode")
    ways = ev.where(F.col("OrderID").isNotNull()).groupBy("OrderID").agg(
        F.min(at_status("PickedUp")).alias("PickedUpAt"),
        F.min(F.when(arrived, F.struct("Timestamp", "PartnerID", "PINCode"))).alias("end"),
    )
    minutes = F.timestamp_diff("MICROSECOND", F.col("PickedUpAt"), F.col("end.Timestamp")) / 60e6
    return ways.select("OrderID", "PickedUpAt", "end.PartnerID", "end.PINCode", minutes.alias("Minutes")).where("Minutes > 0")


def partner_speed_factors(ev: DataFrame) -> DataFrame:
    """How long each partner's trips take, against others in the same PIN codes and hours.

    The logarithm of a trip's minutes is a constant plus an effect of its partner, of its PIN code
    and of the hour of its pick-up, fitted to all trips by least squares plus ``SHRINKAGE`` times
    the squared effects. ``TimeFactor`` is e to the power of the partner's effect: 1.1 means 10%
    slower than usual there and then. ``Trips`` counts the partner's trips.

    Trips that share partner, PIN code and hour are one weighted cell, which changes nothing in the
    result. Given the other effects, each partner's own follows from its cells alone, so only
    those of PIN codes and hours are searched for, by conjugate gradients. These need a few dozen
    passes over the cells however many partners there are; the driver holds one number for each PIN code.
    """
    cells = trips(ev).groupBy("PartnerID", "PINCode", F.hour("PickedUpAt").alias("hour"))
    cells = stage(cells.agg(F.count("*").cast("double").alias("trips"), F.avg(F.log("Minutes")).alias("label")), "trip-cells")
    if cells.isEmpty():
        return cells.select("PartnerID", F.col("trips").cast("long").alias("Trips"), F.col("label").alias("TimeFactor"))
    pins = StringIndexer(inputCol="PINCode", outputCol="code").fit(cells)
    place = (F.col("code") + FIRST_PIN).cast("int").alias("place")
    usual = F.lit(cells.agg(F.sum(F.col("trips") * F.col("label")) / F.sum("trips")).first()[0])
    cell = F.struct(place, (F.col("hour") + 1).alias("hour"), "trips", (F.col("label") - usual).alias("label"))
    by_partner = pins.transform(cells).groupBy("PartnerID").agg(F.collect_list(cell).alias("c"))
    by_partner = stage(by_partner.select("PartnerID", "c.place", "c.hour", "c.trips", "c.label"), "partner-trips")

    size = FIRST_PIN + len(pins.labels)
    penalty = np.full(size, SHRINKAGE)
    penalty[0] = 0  # of the constant
    rest, weights = _left_by_partners(by_partner, None, size)
    scale = weights + penalty
    effects, step = np.zeros(size), rest / scale
    size_of_rest = first = rest @ step
    while size_of_rest > 1e-13 * first:
        change = _left_by_partners(by_partner, step, size)[0] + penalty * step
        along = size_of_rest / (step @ change)
        effects, rest = effects + along * step, rest - along * change
        before, size_of_rest = size_of_rest, rest @ (rest / scale)
        step = rest / scale + size_of_rest / before * step

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place, hour, trips, label = _cells(batch)
            own, total = _own_effects(row, trips, label - _shared(effects, place, hour), batch.num_rows)
            columns = [batch.column(0), pa.array(total.astype(np.int64)), pa.array(np.exp(own))]
            yield pa.RecordBatch.from_arrays(columns, ["PartnerID", "Trips", "TimeFactor"])

    return by_partner.mapInArrow(factors, "PartnerID string, Trips long, TimeFactor double")


def _cells(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The row of each cell in a batch of partners, and the cells' place, hour, trips and label."""
    row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy())
    return [row, *(c.flatten().to_numpy() for c in batch.columns[1:])]


def _shared(effects: np.ndarray, place: np.ndarray, hour: np.ndarray) -> np.ndarray:
    """What the constant, PIN code and hour of each cell add up to."""
    return effects[0] + effects[place] + effects[hour]


def _own_effects(row: np.ndarray, trips: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The effects of partners that explain ``value`` best, and their trips."""
    total = np.bincount(row, trips, rows)
    return np.bincount(row, trips * value, rows) / (total + SHRINKAGE), total


def _left_by_partners(by_partner: DataFrame, effects: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What partners leave unexplained of the labels, or of shared ``effects``: its sum over all
    trips, over those of each hour and of each PIN code; and the number of these trips."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size))
        for batch in batches:
            row, place, hour, trips, label = _cells(batch)
            value = label if effects is None else _shared(effects, place, hour)
            rest = trips * (value - _own_effects(row, trips, value, batch.num_rows)[0][row])
            for found, numbers in zip(sums, (rest, trips), strict=True):
                found += np.bincount(place, numbers, size) + np.bincount(hour, numbers, size)
                found[0] += numbers.sum()
        at = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(s[at]) for s in sums)], ["at", "rest", "trips"])

    sums = by_partner.mapInArrow(add_up, "at long, rest double, trips double").groupBy("at").agg(F.sum("rest"), F.sum("trips"))
    found = np.zeros((2, size))
    for at, *numbers in sums.collect():
        found[:, at] = numbers
    return found[0], found[1]


def servings(ev: DataFrame) -> DataFrame:
    """Distinct orders, partners and six-digit PIN codes of accepted orders."""
    pin = F.regexp_extract("PINCode", r"^\s*([0-9]{6})\s*$", 1)
    taken = ev.where(is_status("Accepted") & F.col("OrderID").isNotNull() & is_assigned())
    return taken.select("OrderID", "PartnerID", pin.alias("PINCode")).where("PINCode <> ''").distinct()


def dispatch_zones(ev: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """PIN codes in zones that partners rarely leave, and how well the zones do that.

    Every PIN code starts as a zone. In each round a partner's main zone is the one with most of
    its servings, and every other zone it serves pulls towards it with the servings there. Zones
    that pull each other most are joined, unless the result would hold more than ``LARGEST_ZONE``
    of all servings, until none can be joined.

    Returns ``PINCode``, ``Zone`` (its number) and ``Servings``, and two shares: of servings in the
    main zone of their partner, and of servings in the largest zone.
    """
    counts = stage(servings(ev).groupBy("PartnerID", "PINCode").agg(F.count("*").alias("n")), "zone-servings")
    pins = counts.groupBy("PINCode").agg(F.sum("n").alias("Servings"))
    pins = stage(pins.withColumn("Zone", F.xxhash64("PINCode")), "zones")
    total = pins.agg(F.sum("Servings")).first()[0] or 0
    served = stage(counts.select("PartnerID", F.xxhash64("PINCode").alias("Zone"), "n"), "zone-partners")
    while True:
        sizes = served.groupBy("Zone").agg(F.sum("n").alias("size"))
        joined = stage(_closest(_pulls(served), sizes, total * LARGEST_ZONE), "zone-pairs")
        if joined.isEmpty():
            break
        pins, served = (_renamed(df, joined) for df in (pins, served))
        pins = stage(pins, "zones")
        served = stage(served.groupBy("PartnerID", "Zone").agg(F.sum("n").alias("n")), "zone-partners")
    main = served.groupBy("PartnerID").agg(F.max("n").alias("n")).agg(F.sum("n")).first()[0] or 0
    largest = sizes.agg(F.max("size")).first()[0] or 0
    shares = {"main_zone_share": main / max(total, 1), "largest_zone_share": largest / max(total, 1)}
    return pins.select("PINCode", "Zone", "Servings"), shares


def _pulls(served: DataFrame) -> DataFrame:
    """Servings outside their partner's main zone, for each pair of such a zone and the main one."""
    # A window, since a join would send every partner through the driver in each round.
    main = F.max(F.struct("n", "Zone")).over(Window.partitionBy("PartnerID"))["Zone"]
    away = served.withColumn("main", main).where("Zone <> main")
    return away.groupBy(F.least("Zone", "main").alias("low"), F.greatest("Zone", "main").alias("high")).agg(F.sum("n").alias("pull"))


def _closest(pulls: DataFrame, sizes: DataFrame, largest: float) -> DataFrame:
    """Pairs of zones (``low``, ``high``) that pull each other most, of those that may be joined."""
    for side in ("low", "high"):
        pulls = pulls.join(sizes.select(F.col("Zone").alias(side), F.col("size").alias(f"size_{side}")), side)
    # Small zones go first: a pull counts by the share that it is of the smaller zone.
    rank = F.struct(F.col("pull") / F.least("size_low", "size_high"), "pull", "low", "high")
    fits = pulls.where(F.col("size_low") + F.col("size_high") <= largest).select("low", "high", rank.alias("rank"))
    ends = fits.select(F.explode(F.array("low", "high")).alias("Zone"), "rank")
    best = ends.groupBy("Zone").agg(F.max("rank").alias("rank"))
    return best.groupBy("rank").agg(F.count("*").alias("ends")).where("ends = 2").select("rank.low", "rank.high")


def _renamed(df: DataFrame, joined: DataFrame) -> DataFrame:
    zone = F.coalesce("low", "Zone").alias("Zone")
    found = df.join(joined, F.col("Zone") == F.col("high"), "left")
    return found.select(*[zone if c == "Zone" else F.col(c) for c in df.columns])
