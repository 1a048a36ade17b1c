"""Emergency incident state, resolution times and nearby cameras."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.geo import EARTH_RADIUS_KM, haversine_km, with_cell, with_cells_within
from roadlens.functions.ids import content_uuid
from roadlens.functions.timefmt import epoch_micros_ntz, parse_event_time
from roadlens.operators.groups import connected_groups
from roadlens.schemas import STATUS_ORDER
from roadlens.sources.tables import materialize


def status_rank(status: Column) -> Column:
    """Position of a status in the normal progression; unknown statuses rank lowest."""
    rank = F.lit(-1)
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(status == s, F.lit(i)).otherwise(rank)
    return rank


def usable_reports(emergency: DataFrame) -> DataFrame:
    """Reports with a status and a parseable event time, with ``event_time``, ``rank`` and ``report_key``."""
    r = emergency.withColumn("event_time", parse_event_time("timestamp"))
    r = r.where(F.col("status").isNotNull() & F.col("event_time").isNotNull())
    return r.withColumn("rank", status_rank(F.col("status"))).withColumn(
        "report_key", content_uuid(*emergency.columns)
    )


STATE_FIELDS = ["status", "event_time", "type", "latitude", "longitude"]


def _state_order() -> Column:
    """Latest report wins: later event time, then later arrival, then further status."""
    return F.struct(F.col("event_time"), F.col("received_at"), F.col("rank"))


def _winner() -> Column:
    """The winning report's fields, with those that decide between reports."""
    report = F.struct(*[F.col(c) for c in STATE_FIELDS], F.col("received_at"), F.col("rank"))
    return F.max_by(report, _state_order()).alias("s")


def incident_states(reports: DataFrame) -> DataFrame:
    """Per incident: incident_id and ``s``, a struct of the winning report with its ordering fields."""
    return reports.groupBy("incident_id").agg(_winner())


def merge_states(states: DataFrame) -> DataFrame:
    """One state per incident from any number of them: the later report wins.

    States may come in any order and more than once.
    """
    order = F.struct(F.col("s.event_time"), F.col("s.received_at"), F.col("s.rank"))
    return states.groupBy("incident_id").agg(F.max_by("s", order).alias("s"))


def state_rows(states: DataFrame) -> DataFrame:
    """Flatten incident states into output rows, with ``reports`` where the states have it."""
    counted = ["reports"] if "reports" in states.columns else []
    return states.select("incident_id", *[F.col(f"s.{c}").alias(c) for c in STATE_FIELDS], *counted)


def incident_latest_status(emergency: DataFrame) -> DataFrame:
    """Current state of every incident from its status reports, with its distinct report count."""
    reports = usable_reports(emergency)
    return state_rows(reports.groupBy("incident_id").agg(_winner(), F.count_distinct("report_key").alias("reports")))


def incident_status_transitions(emergency: DataFrame) -> DataFrame:
    """Moves between consecutive statuses of each incident, counted per incident type.

    Each incident's usable reports (exact repeats once) are ordered as the
    state is: event time, then arrival, then status progression. ``backward``
    marks a move to an earlier status, i.e. reports that arrived out of order
    or a status that was reopened. An incident has a handful of reports, so
    the per-incident window stays small.
    """
    r = usable_reports(emergency).dropDuplicates(["report_key"])
    w = Window.partitionBy("incident_id").orderBy("event_time", "received_at", "rank", "report_key")
    r = r.select("type", "status", "rank", F.lag("status").over(w).alias("prev"), F.lag("rank").over(w).alias("prev_rank"))
    moves = r.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("status")))
    return moves.groupBy("type", F.col("prev").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.first(F.col("rank") < F.col("prev_rank")).alias("backward")
    )


def incident_resolution_times(emergency: DataFrame) -> DataFrame:
    """Minutes from each incident's first report to its first 'Resolved' report."""
    r = emergency.select("incident_id", "status", parse_event_time("timestamp").alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    g = r.groupBy("incident_id").agg(
        F.min("event_time").alias("first_report"),
        F.min(F.when(F.col("status") == "Resolved", F.col("event_time"))).alias("resolved_at"),
    ).where(F.col("resolved_at").isNotNull())
    minutes = (epoch_micros_ntz("resolved_at") - epoch_micros_ntz("first_report")) / F.lit(60_000_000.0)
    return g.select("incident_id", "first_report", "resolved_at", minutes.alias("minutes"))


def incident_positions(emergency: DataFrame) -> DataFrame:
    """One position per incident: its first report by arrival, ties by smaller latitude then longitude."""
    return emergency.groupBy("incident_id").agg(
        F.min_by(
            F.struct("latitude", "longitude"), F.struct("received_at", "latitude", "longitude")
        ).alias("p")
    ).select("incident_id", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))


def camera_positions(traffic: DataFrame) -> DataFrame:
    """One position per camera: its first row with a position by arrival, ties by smaller latitude."""
    t = traffic.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return t.groupBy("camera_id").agg(
        F.min_by(F.struct("latitude", "longitude"), F.struct("received_at", "latitude", "longitude")).alias("p")
    ).select("camera_id", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))


def points_within(left: DataFrame, right: DataFrame, left_id: str, right_id: str, radius_km: float,
                  cell_deg: float = 0.02) -> DataFrame:
    """All (left, right) point pairs within ``radius_km`` great-circle distance.

    Right points are hashed to one grid cell of ``cell_deg`` degrees; each left
    point is replicated to every cell its radius can reach (wider in longitude
    towards the poles). An equi-join on the cell then finds the candidates and
    the exact haversine distance filters them, so work grows with the number
    of nearby pairs, not with the product of the two tables. The default cell
    (0.02 degrees, about the 2 km radius) keeps the candidates close to the
    true neighbours while a point spans only a few cells.
    """
    def located(points: DataFrame, name: str, side: str) -> DataFrame:
        full = points.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude"))
        full = full.select(name, "latitude", "longitude")
        full = with_cells_within(full, radius_km, cell_deg) if side == "l" else with_cell(full, cell_deg)
        return full.withColumnsRenamed({"latitude": f"{side}_lat", "longitude": f"{side}_lon"})

    pairs = located(left, left_id, "l").join(located(right, right_id, "r"), ["cell_lat", "cell_lon"])
    d = haversine_km(F.col("l_lat"), F.col("l_lon"), F.col("r_lat"), F.col("r_lon"))
    return pairs.select(left_id, right_id, d.alias("distance_km")).where(F.col("distance_km") <= radius_km)


def incidents_near_cameras(emergency: DataFrame, traffic: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Every (incident, camera) pair within ``radius_km`` of each other."""
    return points_within(incident_positions(emergency), camera_positions(traffic), "incident_id", "camera_id", radius_km)


def merge_reports_of_one_incident(reports: DataFrame, minutes: int = 15, radius_km: float = 20.0) -> DataFrame:
    """Which reports are about the same incident: id, incident_key (the smallest id among them).

    ``reports`` holds id (unique), incident_type, event_time, latitude and longitude. Two reports are linked
    when their types are equal, at most ``minutes`` lie between them and at most ``radius_km``; whatever is
    connected by links is one incident.

    All reports of a type within one small cell of space and time are linked with each other. Such a cell is one
    node, named by its smallest id, so a crowd of reports about one accident costs no pairs. Only reports in
    different cells near each other are compared.
    """
    span = minutes * 60_000_000
    # The diagonal of a cell is just below the radius.
    side = 0.999 * math.degrees(radius_km / EARTH_RADIUS_KM) / math.sqrt(2)
    moment = epoch_micros_ntz("event_time")
    cell = ["incident_type", F.floor(moment / span), F.floor(F.col("latitude") / side), F.floor(F.col("longitude") / side)]
    nodes = materialize(
        reports.select(
            "id", "incident_type", "latitude", "longitude", moment.alias("moment"), F.floor(moment / span).alias("slot"),
            F.min("id").over(Window.partitionBy(*cell)).alias("node"),
        )
    )
    points = nodes.drop("id").distinct()
    later = points.withColumnsRenamed({"node": "other", "moment": "other_moment", "latitude": "other_lat", "longitude": "other_lon"})
    later = later.withColumns({"latitude": F.col("other_lat"), "longitude": F.col("other_lon")})
    reached = points.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_next")).withColumn("slot", F.col("slot") + F.col("_next")).drop("_next")
    reached = with_cells_within(reached, radius_km, 2 * side).withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
    pairs = reached.join(with_cell(later, 2 * side).drop("latitude", "longitude"), ["incident_type", "slot", "cell_lat", "cell_lon"])
    near = (
        (F.col("node") != F.col("other")) & (F.abs(F.col("other_moment") - F.col("moment")) <= span)
        & (haversine_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")) <= radius_km)
    )
    groups = connected_groups(pairs.where(near).select(F.col("node").alias("a"), F.col("other").alias("b")))
    return nodes.join(groups, "node", "left").select("id", F.coalesce("root", "node").alias("incident_key"))


def merged_incidents(reports: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per incident of ``keys`` (id, incident_key): type, reports, distinct vehicles, first and last time."""
    return reports.join(keys, "id").groupBy("incident_key").agg(
        F.first("incident_type").alias("type"), F.count(F.lit(1)).alias("records"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
    )


# Closed incidents are looked up by the slots of time they were open in; those open in more slots than this,
# or for good, are looked up by place alone.
SLOT_HOURS = 6
MOST_SLOTS = 120
ANY_SLOT = -1


def _slot(ts: str) -> Column:
    return F.floor(epoch_micros_ntz(ts) / F.lit(SLOT_HOURS * 3_600_000_000))


def open_incidents(emergency: DataFrame) -> DataFrame:
    """Where and when each incident was open: incident_id, latitude, longitude, opened, closed (null: still open).

    An incident opens with its earliest report and closes with its earliest 'Resolved' one. Its position is that of
    its earliest report, ties by smaller latitude, then longitude.
    """
    r = emergency.withColumn("event_time", parse_event_time("timestamp")).where(F.col("event_time").isNotNull())
    first = F.min(F.struct("event_time", "latitude", "longitude")).alias("first")
    closed = F.min(F.when(F.col("status") == "Resolved", F.col("event_time"))).alias("closed")
    return r.groupBy("incident_id").agg(first, closed).select(
        "incident_id", "first.latitude", "first.longitude", F.col("first.event_time").alias("opened"), "closed"
    )


def warning_zones(incidents: DataFrame, radius_km: float = 25.0, cell_deg: float = 0.25) -> DataFrame:
    """:func:`open_incidents` spread over the grid cells and slots of time in which a driver may have to be warned."""
    full = incidents.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude"))
    short = F.col("closed").isNotNull() & (_slot("closed") - _slot("opened") < MOST_SLOTS)
    slots = F.when(short, F.sequence(_slot("opened"), F.greatest(_slot("opened"), _slot("closed")))).otherwise(F.array(F.lit(ANY_SLOT).cast("bigint")))
    spread = with_cells_within(full, radius_km, cell_deg).withColumn("slot", F.explode(slots))
    return spread.withColumnsRenamed({"latitude": "incident_lat", "longitude": "incident_lon"})


def readings_by_zone(readings: DataFrame, cell_deg: float = 0.25) -> DataFrame:
    """Readings for :func:`nearest_open_incidents`, brought together by slot of time and grid cell and in order of their ids.

    ``readings`` holds unique id, vehicle_id, event_time, latitude and longitude. Store the result (``persist``) before the
    join: the optimizer drops the order of rows that go straight into one.
    """
    placed = with_cell(readings, cell_deg).withColumn("slot", F.explode(F.array(_slot("event_time"), F.lit(ANY_SLOT).cast("bigint"))))
    return placed.repartition("slot", "cell_lat", "cell_lon").sortWithinPartitions("id", "vehicle_id", "event_time")


def nearest_open_incidents(placed: DataFrame, zones: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Per reading near an incident that was open at its event time: the nearest one, and how many there are.

    ``placed`` comes from :func:`readings_by_zone` and ``zones`` from :func:`warning_zones`, with the same cells and radius.
    Ties go to the smaller incident_id. Readings without such an incident give no row. The hash join keeps the order of
    the readings, so the incidents near each one are summed up as they are found; many more pairs than readings
    need not be held and sorted.
    """
    pairs = placed.join(zones.hint("shuffle_hash"), ["slot", "cell_lat", "cell_lon"])
    is_open = (F.col("event_time") >= F.col("opened")) & (F.col("closed").isNull() | (F.col("event_time") < F.col("closed")))
    away = haversine_km(F.col("latitude"), F.col("longitude"), F.col("incident_lat"), F.col("incident_lon"))
    near = pairs.where(is_open).select("id", "vehicle_id", "event_time", "incident_id", away.alias("distance_km")).where(F.col("distance_km") <= radius_km)
    nearest = near.groupBy("id", "vehicle_id", "event_time").agg(
        F.min(F.struct("distance_km", "incident_id")).alias("nearest"), F.count(F.lit(1)).alias("open_incidents")
    )
    return nearest.select("id", "vehicle_id", "event_time", "nearest.incident_id", "nearest.distance_km", "open_incidents")
