"""The follow-on link: a time-window and square-box self-join of trips.

The ordered pair (a, b) of trips is a link when

    a.dropoff_time <= b.pickup_time < a.dropoff_time + duration
    a.dropoff_lat - δ <= b.pickup_lat <= a.dropoff_lat + δ
    a.dropoff_lng - δ <= b.pickup_lng <= a.dropoff_lng + δ

with δ = degrees(distance_m / 6371000). a = b is allowed and duplicate
trips multiply links; every matching pair is returned, however the data
is partitioned.

Spark has no range join, so the predicate is planned as an equi-join on a
space-time cell plus the exact predicate as a residual:

* a cell is (time bucket, latitude cell, longitude cell) with a time
  bucket of ``cell_factor * duration`` and a square cell side of
  ``cell_factor * 2δ``. Small windows get a larger factor, up to the size
  of cell that still holds few trips, as the larger the cells, the fewer
  windows lie in more than one;
* every pickup gets exactly one cell;
* every dropoff window is exploded into each cell it touches, at most two
  per axis.

The cell functions are monotonic, so a pickup inside a window always sits
in one of that window's cells, and as a pickup has a single cell no pair
is produced twice. The join shuffles both sides on the cell (or
broadcasts one when Spark proves it small).

Hot cells, such as a busy stand in a busy minute, are split on both sides:
pickups and windows each fall into slices by a hash of their columns, and
every pickup slice meets every window slice under a key of its own. Hot
cells are found on the rows whose hash falls into a fixed share, so the same
rows give the same slices however often Spark computes them, and no job runs
while the plan is built. The result is exact whatever the estimate.

Reports that only count or average links need no pairs of trips.
``link_events`` pairs the distinct dropoff and pickup events instead, each
pair with the number of links it stands for.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelink.functions.geo import delta_degrees, great_circle_m
from farelink.functions.timegap import gap_interval, gap_seconds
from farelink.operators.regions import duration_micros
from farelink.schema import EARTH_RADIUS_M, FROM_COLUMNS, LINK_COLUMNS, TO_COLUMNS, TRIP_COLUMNS

DEFAULT_DURATION = timedelta(seconds=60)
DEFAULT_DISTANCE_M = 20.0

DROPOFF_EVENT = ("dropoff_time", "dropoff_lat", "dropoff_lng")
PICKUP_EVENT = ("pickup_time", "pickup_lat", "pickup_lng")

# The columns of a setting of window and distance.
SETTING = ("window_seconds", "distance_m")

# No two times, and no two coordinates, are further apart; wider settings are the same and would overflow.
MAX_WINDOW_SECONDS, MAX_DELTA = 400_000_000_000, 400.0

_HOUR = 3_600_000_000

# Most distinct hours by which earlier trips are looked up one by one.
MAX_HOURS = 1000

# Cells are at least as large as one of 8 minutes and 0.003 degrees (some 300 m), unless that takes more than MAX_CELL_FACTOR.
CELL_SIZE = 480e6 * 0.003**2
MAX_CELL_FACTOR = 64

# Columns naming a space-time cell.
CELL = ("_t", "_y", "_x")

# Rows of one side that one join task should meet in one cell; a hotter cell is split into slices.
HOT_CELL_ROWS = 20_000

# Share of rows looked at to find hot cells.
HOT_CELL_SAMPLE = 0.01

# Most cells split into slices, the hottest first; bounds the broadcast table of hot cells.
# Adaptive execution is left to split the partitions of any further ones.
MAX_HOT_CELLS = 100_000


def _side(trips: DataFrame, prefix: str, keep: tuple[str, ...]) -> DataFrame:
    return trips.select(*[F.col(c).alias(f"{prefix}{c}") for c in keep + TRIP_COLUMNS])


def link_trips(trips: DataFrame, duration: timedelta | int | float = DEFAULT_DURATION,
               distance_m: float = DEFAULT_DISTANCE_M, cell_factor: int = 2,
               keep: tuple[str, ...] = (), max_cell_rows: int | None = HOT_CELL_ROWS,
               hot_cell_sample: float = HOT_CELL_SAMPLE) -> DataFrame:
    """Every ordered pair of trips where b's pickup follows a's dropoff in the window and box.

    ``trips`` has the eight trip columns (and any ``keep`` columns, which
    are carried on both sides as ``from_<c>`` and ``to_<c>``). Parameters
    are checked before any plan is built: a negative or NaN duration and a
    distance that is not > 0 raise ``ValueError``. A zero duration gives
    no links.

    Columns: ``from_*`` then ``to_*``, each the keep columns and the eight
    trip columns.
    """
    return link_pairs(trips, trips, duration, distance_m, cell_factor, keep, max_cell_rows, hot_cell_sample)


def link_pairs(froms: DataFrame, tos: DataFrame, duration: timedelta | int | float = DEFAULT_DURATION,
               distance_m: float = DEFAULT_DISTANCE_M, cell_factor: int = 2,
               keep: tuple[str, ...] = (), max_cell_rows: int | None = HOT_CELL_ROWS,
               hot_cell_sample: float = HOT_CELL_SAMPLE) -> DataFrame:
    """Links from the dropoffs of ``froms`` to the pickups of ``tos``.

    ``link_trips`` is the case ``froms = tos``. Linking new trips to
    trips already linked uses the two directions separately, so that the
    links among the old trips are not computed again.

    ``max_cell_rows`` is the number of rows of either side above which a
    cell is split, ``hot_cell_sample`` the share of rows looked at to find
    such cells. ``None`` turns splitting off.
    """
    keep = tuple(keep)
    return _join_windows(_side(froms, "from_", keep), _side(tos, "to_", keep), F.lit(duration_micros(duration)),
                         F.lit(delta_degrees(distance_m)), cell_factor, max_cell_rows, hot_cell_sample)


def link_events(trips: DataFrame, duration: timedelta | int | float = DEFAULT_DURATION,
                distance_m: float = DEFAULT_DISTANCE_M) -> DataFrame:
    """The links of ``trips`` by event: equal dropoffs and equal pickups are paired once.

    Columns: the time and point of the dropoff and of the following pickup,
    named as in links, and ``pairs``, the number of links between them. The
    sum of ``pairs`` is the number of links. Repeated times at a busy stand
    cost one row instead of one for every pair of trips.
    """
    froms, tos = _events(trips)
    return _event_pairs(_join_windows(froms, tos, F.lit(duration_micros(duration)), F.lit(delta_degrees(distance_m))))


def link_events_by_setting(trips: DataFrame, settings: DataFrame) -> DataFrame:
    """The link events of every setting (``window_seconds``, ``distance_m``, both above 0 and distinct) in one join.

    Each setting costs no more than its own links do, and one that lies
    within another is read from the links of that one. The settings' two
    columns come first.
    """
    return _event_pairs(_join_widest(*_events(trips), settings.select(*SETTING)), SETTING)


def first_links_by_setting(trips: DataFrame, events: DataFrame, order: list[Column], n: int,
                           at_one_point: bool = False) -> DataFrame:
    """The first ``n`` links of every setting in ``order``, which begins with the pickup time, with ranks 1..n.

    With ``at_one_point`` only same-location links count.

    ``events`` are link events of ``trips`` by setting. The first n of them
    hold the first n links, so only trips up to the last of their pickups are
    paired. Columns: the setting, ``rank`` and the link columns.
    """
    def leading(rows: DataFrame, by: list[Column]) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*SETTING).orderBy(*by)).cast("bigint")).where(F.col("rank") <= n)

    def wanted(links: DataFrame) -> DataFrame:
        return same_location_links(links) if at_one_point else links

    # One row per setting.
    last = F.broadcast(leading(wanted(events).select(*SETTING, "to_pickup_time"), [F.col("to_pickup_time")])
                       .groupBy(*SETTING).agg(F.max("to_pickup_time").alias("_last")))
    froms = _side(trips, "from_", ()).join(last, F.col("from_dropoff_time") <= F.col("_last")).drop("_last")
    tos = _side(trips, "to_", ()).join(last, F.col("to_pickup_time") <= F.col("_last")).drop("_last")
    # So few rows need no look for hot cells.
    return leading(wanted(_join_settings(froms, tos, None)), order).select(*SETTING, "rank", *LINK_COLUMNS)


def _join_settings(froms: DataFrame, tos: DataFrame, max_cell_rows: int | None = HOT_CELL_ROWS) -> DataFrame:
    """Links between rows of equal setting, each by that setting."""
    return _join_windows(froms, tos, *_setting_reach(), max_cell_rows=max_cell_rows, by=SETTING)


def _setting_reach() -> tuple[Column, Column]:
    """The microseconds and degrees that a row's setting reaches."""
    return (F.round(F.least(F.col("window_seconds"), F.lit(MAX_WINDOW_SECONDS)) * 1_000_000),
            F.least(F.degrees(F.col("distance_m") / EARTH_RADIUS_M), F.lit(MAX_DELTA)))


def _join_widest(froms: DataFrame, tos: DataFrame, settings: DataFrame) -> DataFrame:
    """Links between rows by every one of ``settings``, whose columns come first.

    All links of a setting are links of any other with a window and a distance
    at least as large. So only settings that lie within no other are joined, and
    each of the others picks its links from those of one that holds it.
    """
    wide = [f"_wide_{c}" for c in SETTING]
    outer = settings.select(*[F.col(c).alias(w) for c, w in zip(SETTING, wide)])
    # The largest by window, then distance, lies within no other.
    within = (settings.join(F.broadcast(outer), (F.col(wide[0]) >= F.col(SETTING[0])) & (F.col(wide[1]) >= F.col(SETTING[1])))
              .groupBy(*settings.columns).agg(F.max(F.struct(*wide)).alias("_wide")).select(*settings.columns, "_wide.*"))
    widest = within.select(*[F.col(w).alias(c) for c, w in zip(SETTING, wide)]).distinct()
    links = _join_settings(froms.crossJoin(F.broadcast(widest)), tos.crossJoin(F.broadcast(widest)))
    found = links.withColumnsRenamed(dict(zip(SETTING, wide))).join(F.broadcast(within), wide)
    columns = [c for c in links.columns if c not in SETTING]
    return found.where(_in_reach(*_setting_reach())).select(*settings.columns, *columns)


def linked_events(nodes: DataFrame, duration: timedelta | int | float = DEFAULT_DURATION,
                  distance_m: float = DEFAULT_DISTANCE_M) -> DataFrame:
    """The links of ``nodes`` by the ids of their events, each pair once: ``u``, the ``dropoff_event``, and ``v``, the ``pickup_event``.

    ``nodes`` has ``node``, the trip columns and both ids, each twice the smallest node that shares the event, and one more for dropoffs.
    """
    return _join_windows(*_node_events(nodes), F.lit(duration_micros(duration)), F.lit(delta_degrees(distance_m))).select("u", "v")


def linked_events_by_setting(nodes: DataFrame, settings: DataFrame) -> DataFrame:
    """``linked_events`` of every setting (``setting``, ``window_seconds``, ``distance_m``, both above 0 and distinct): setting, u, v."""
    return _join_widest(*_node_events(nodes), settings.select("setting", *SETTING)).select("setting", "u", "v")


def _node_events(nodes: DataFrame) -> list[DataFrame]:
    """The distinct dropoff events (``u``) and pickup events (``v``) of ``nodes``, each from the node that gave it its id."""
    return [nodes.where(F.shiftright(event, 1) == F.col("node")).select(F.col(event).alias(name), *[F.col(c).alias(f"{end}_{c}") for c in columns])
            for event, name, end, columns in (("dropoff_event", "u", "from", DROPOFF_EVENT), ("pickup_event", "v", "to", PICKUP_EVENT))]


def pickup_lags(trips: DataFrame, before: int = 15, after: int = 15, distance_m: float = DEFAULT_DISTANCE_M) -> DataFrame:
    """How many pickups lie near a dropoff in each whole minute from ``before`` minutes before it to ``after`` after it.

    Columns: ``lag_minute``, -before to after - 1, ``pairs`` of dropoff and
    pickup, and ``same_location_pairs``. Each minute has a row. The row for
    0 counts the links of the default window.

    Dropoffs are moved back by ``before`` minutes, so that one join of events covers all lags.
    """
    minute = 60_000_000
    early = F.timestamp_micros(F.unix_micros("dropoff_time") - F.lit(before * minute))
    events = link_events(trips.withColumn("dropoff_time", early), timedelta(minutes=before + after), distance_m)
    lag = F.floor((F.unix_micros("to_pickup_time") - F.unix_micros("from_dropoff_time")) / F.lit(minute)) - before
    found = events.groupBy(lag.alias("lag_minute")).agg(
        F.sum("pairs").alias("pairs"), F.sum(F.when(same_location(events), F.col("pairs"))).alias("same_location_pairs"))
    minutes = trips.sparkSession.range(-before, after).withColumnRenamed("id", "lag_minute")
    return minutes.join(found, "lag_minute", "left").select(
        F.col("lag_minute").cast("int"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("pairs", "same_location_pairs")])


def _events(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct dropoff and pickup events with the number of trips that share each."""
    return (
        trips.groupBy(*[F.col(c).alias(f"from_{c}") for c in DROPOFF_EVENT]).agg(F.count(F.lit(1)).alias("_from_trips")),
        trips.groupBy(*[F.col(c).alias(f"to_{c}") for c in PICKUP_EVENT]).agg(F.count(F.lit(1)).alias("_to_trips")),
    )


def _event_pairs(joined: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return joined.select(*by, *[f"from_{c}" for c in DROPOFF_EVENT], *[f"to_{c}" for c in PICKUP_EVENT],
                         (F.col("_from_trips") * F.col("_to_trips")).alias("pairs"))


def _join_windows(a: DataFrame, b: DataFrame, window_us: Column, delta: Column, cell_factor: int = 2,
                  max_cell_rows: int | None = HOT_CELL_ROWS, hot_cell_sample: float = HOT_CELL_SAMPLE,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``a`` (``from_dropoff_*``) with the rows of ``b`` (``to_pickup_*``) in their window and box.

    ``by`` names columns of both sides that must agree; ``window_us`` and ``delta`` may use them.
    """
    if int(cell_factor) < 1:
        raise ValueError("cell_factor must be >= 1")
    # A short window is an int literal, and its multiples may not fit one.
    window_us = window_us.cast("bigint")
    out_columns = a.columns + [c for c in b.columns if c not in by]
    # An empty window holds nothing and has no cells.
    a = a.where(window_us > 0)
    bucket, side = cell_size(window_us, delta, int(cell_factor))

    drop_us = F.unix_micros(F.col("from_dropoff_time"))
    drop_lat, drop_lng = F.col("from_dropoff_lat"), F.col("from_dropoff_lng")
    lo_lat, hi_lat = drop_lat - delta, drop_lat + delta
    lo_lng, hi_lng = drop_lng - delta, drop_lng + delta
    windows = (
        a.withColumn("_t", F.explode(F.sequence(F.floor(drop_us / bucket),
                                                F.floor((drop_us + window_us - 1) / bucket))))
        .withColumn("_y", F.explode(F.sequence(F.floor(lo_lat / side), F.floor(hi_lat / side))))
        .withColumn("_x", F.explode(F.sequence(F.floor(lo_lng / side), F.floor(hi_lng / side))))
    )

    pick_us = F.unix_micros(F.col("to_pickup_time"))
    pick_lat, pick_lng = F.col("to_pickup_lat"), F.col("to_pickup_lng")
    pickups = b.withColumns({"_t": F.floor(pick_us / bucket), "_y": F.floor(pick_lat / side),
                             "_x": F.floor(pick_lng / side)})
    key = [*by, *CELL]
    if max_cell_rows:
        windows, pickups = slice_hot_cells(windows, a.columns, pickups, b.columns, key, int(max_cell_rows),
                                            hot_cell_sample)
        key = key + ["_window_slice", "_pickup_slice"]
    return windows.join(pickups, key, "inner").where(_in_reach(window_us, delta)).select(*out_columns)


def _in_reach(window_us: Column, delta: Column) -> Column:
    """Whether the pickup of a pair lies in the window and box of its dropoff."""
    drop_us, pick_us = F.unix_micros("from_dropoff_time"), F.unix_micros("to_pickup_time")
    inside = (pick_us >= drop_us) & (pick_us < drop_us + window_us.cast("bigint"))
    for axis in ("lat", "lng"):
        drop, pick = F.col(f"from_dropoff_{axis}"), F.col(f"to_pickup_{axis}")
        inside = inside & (pick >= drop - delta) & (pick <= drop + delta)
    return inside


def cell_size(window_us: Column, delta: Column, cell_factor: int = 2) -> tuple[Column, Column]:
    """The microseconds and degrees that a cell spans, at least ``cell_factor`` times those of the window."""
    window_size = F.greatest(window_us * (delta * 2) * (delta * 2), F.lit(CELL_SIZE / MAX_CELL_FACTOR**3))
    factor = F.greatest(F.lit(cell_factor).cast("bigint"), F.ceil(F.pow(F.lit(CELL_SIZE) / window_size, F.lit(1 / 3))))
    return F.greatest(window_us, F.lit(1)) * factor, delta * (factor * 2.0)


def slice_hot_cells(windows: DataFrame, window_columns: list[str], pickups: DataFrame, pickup_columns: list[str],
                     cell: list[str], max_rows: int, sample: float) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_window_slice`` and ``_pickup_slice``, 0 outside hot cells."""
    share = max(1, round(1 / sample))

    def looked_at(side: DataFrame, columns: list[str], is_window: int) -> DataFrame:
        # The leading constant keeps this hash apart from the one that chooses slices.
        rows = side.where(F.pmod(F.xxhash64(F.lit("sample"), *columns), F.lit(share)) == 0)
        return rows.select(*cell, F.lit(is_window).alias("_w"), F.lit(1 - is_window).alias("_p"))

    counts = (looked_at(windows, window_columns, 1).unionByName(looked_at(pickups, pickup_columns, 0))
              .groupBy(*cell).agg((F.sum("_w") * share).alias("_w"), (F.sum("_p") * share).alias("_p")))
    hot = (counts.where(((F.col("_w") > max_rows) | (F.col("_p") > max_rows)) & (F.col("_w") * F.col("_p") > 0))
           .orderBy((F.col("_w").cast("double") * F.col("_p")).desc(), *cell).limit(MAX_HOT_CELLS)
           .select(*cell, F.ceil(F.col("_w") / max_rows).cast("int").alias("_ws"),
                   F.ceil(F.col("_p") / max_rows).cast("int").alias("_ps")))

    def sliced(side: DataFrame, columns: list[str], own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        count, other_count = (F.coalesce(F.col(c), F.lit(1)) for c in (own[0], other[0]))
        return (side.join(F.broadcast(hot), cell, "left")
                .withColumn(own[1], F.pmod(F.xxhash64(*columns), count).cast("int"))
                .withColumn(other[1], F.explode(F.sequence(F.lit(0), other_count - 1)))
                .drop("_ws", "_ps"))

    window, pickup = ("_ws", "_window_slice"), ("_ps", "_pickup_slice")
    return sliced(windows, window_columns, window, pickup), sliced(pickups, pickup_columns, pickup, window)


def links_touching(new: DataFrame, old: DataFrame | None, duration: timedelta | int | float = DEFAULT_DURATION,
                   distance_m: float = DEFAULT_DISTANCE_M, keep: tuple[str, ...] = ()) -> DataFrame:
    """The links among ``old`` ∪ ``new`` that have at least one end in ``new``.

    ``old`` trips are already linked among themselves, so only three joins
    remain: new to new, old to new and new to old. Old trips are read only
    in the hours the new ones can reach, which Parquet statistics turn into
    skipped row groups.
    """
    parts = [link_pairs(new, new, duration, distance_m, keep=keep)]
    if old is not None:
        reach = duration_micros(duration)
        # Earlier dropoffs a new pickup can follow, and pickups a new dropoff can precede.
        old_from = old.where(_in_hours("dropoff_time", new, "pickup_time", reach, 0))
        old_to = old.where(_in_hours("pickup_time", new, "dropoff_time", 0, reach))
        parts.append(link_pairs(old_from, new, duration, distance_m, keep=keep))
        parts.append(link_pairs(new, old_to, duration, distance_m, keep=keep))
    links = parts[0]
    for p in parts[1:]:
        links = links.unionByName(p)
    return links


def _in_hours(column: str, rows: DataFrame, time: str, before: int, after: int) -> Column:
    """Whether ``column`` may lie from ``before`` to ``after`` microseconds around a ``time`` of ``rows``.

    The hours holding such times are joined to spans with gaps between them.
    Of very many spans only the first and last bounds are used.
    """
    # Microseconds since the epoch: a Python datetime without zone is ambiguous when clocks go back.
    hour = F.floor(F.unix_micros(time) / F.lit(_HOUR)) * F.lit(_HOUR)
    hours = [r[0] for r in rows.select(hour.alias("h")).distinct().where("h IS NOT NULL").orderBy("h").limit(MAX_HOURS + 1).collect()]
    if len(hours) > MAX_HOURS:
        hours = list(rows.agg(F.min(hour), F.max(hour)).first())
        spans = [[hours[0] - before, hours[1] + _HOUR + after]]
    else:
        spans = []
        for h in hours:
            if spans and h - before <= spans[-1][1]:
                spans[-1][1] = h + _HOUR + after
            else:
                spans.append([h - before, h + _HOUR + after])
    inside = F.lit(False)
    for begin, end in spans:
        inside = inside | F.col(column).between(F.timestamp_micros(F.lit(begin)), F.timestamp_micros(F.lit(end)))
    return inside


def same_location(links: DataFrame) -> Column:
    """True when a's dropoff and b's pickup have exactly equal coordinates."""
    return F.coalesce(
        (F.col("from_dropoff_lat") == F.col("to_pickup_lat"))
        & (F.col("from_dropoff_lng") == F.col("to_pickup_lng")),
        F.lit(False),
    )


def same_location_links(links: DataFrame) -> DataFrame:
    """Links whose dropoff and following pickup coordinates are exactly equal."""
    return links.where(same_location(links))


def link_gap_seconds() -> Column:
    """Whole seconds from a's dropoff to b's pickup, rounded down."""
    return gap_seconds(F.col("from_dropoff_time"), F.col("to_pickup_time"))


def link_distance_m() -> Column:
    """Great-circle metres from a's dropoff to b's pickup."""
    return great_circle_m(F.col("from_dropoff_lat"), F.col("from_dropoff_lng"),
                          F.col("to_pickup_lat"), F.col("to_pickup_lng"))


def link_gaps(links: DataFrame) -> DataFrame:
    """Add ``gap`` (day-to-second interval) and ``gap_seconds`` (whole seconds, floored)."""
    return links.withColumns({
        "gap": gap_interval(F.col("from_dropoff_time"), F.col("to_pickup_time")),
        "gap_seconds": link_gap_seconds(),
    })


def link_distances(links: DataFrame) -> DataFrame:
    """Add ``distance_m``, the great-circle metres from dropoff to following pickup."""
    return links.withColumn("distance_m", link_distance_m())


def link_table(links: DataFrame) -> DataFrame:
    """The stored link shape: the 16 link columns, ``gap_seconds`` and ``distance_m``."""
    return links.select(*FROM_COLUMNS, *TO_COLUMNS,
                        link_gap_seconds().alias("gap_seconds"),
                        link_distance_m().alias("distance_m"))
