"""Highway analytics: road layouts, black spots and secondary accidents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wetlane.functions.aggregates import row_count, sums_or_zero
from wetlane.functions.clock import HOUR, wall_clock_seconds, to_timestamp_ntz
from wetlane.functions.text import all_not_null, all_populated, split_semicolon_list
from wetlane.operators.joins import salted_join
from wetlane.operators.ranking import percent_of_total, top_k_per_group
from wetlane.schemas import HIGHWAY_KEY


def explode_road_layouts(accidents: DataFrame) -> DataFrame:
    """Explode staged accidents into one row per road layout. An accident with no layout gets one row with nulls."""
    exploded = accidents.select(
        "id_accidente", F.posexplode_outer(split_semicolon_list("tracado_via"))
    )
    return exploded.selectExpr("id_accidente", "pos + 1 AS position", "col AS layout")


def find_black_spots(accidents: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` deadliest 1 km segments per highway and state. `accidents` must include `precipitation`."""
    segments = (
        accidents.where(all_populated(*HIGHWAY_KEY) & F.isnotnull("km"))
        .groupBy(*HIGHWAY_KEY, F.floor("km").cast("int").alias("km_from"))
        .agg(
            row_count(),
            *sums_or_zero("mortos", "feridos"),
            F.expr("count_if(precipitation > 0) AS wet_accidents"),
        )
        .withColumn("highway_pct", percent_of_total("accidents", *HIGHWAY_KEY))
    )
    top_k = top_k_per_group(
        segments,
        HIGHWAY_KEY,
        [F.desc("mortos"), F.desc("accidents"), F.asc("km_from")],
        k,
    )
    return top_k.select(
        *HIGHWAY_KEY,
        "rank",
        "km_from",
        "accidents",
        "mortos",
        "feridos",
        "wet_accidents",
        "highway_pct",
    )


def find_secondary_accidents(
    accidents: DataFrame, max_metres: int = 2000, max_seconds: int = 2 * HOUR
) -> DataFrame:
    """Match each staged accident to the latest earlier one on its highway within `max_metres` and `max_seconds`.

    Returns the earlier accident's ID and the time and distance gaps. Unmatched accidents are dropped.
    """
    point_key = [*HIGHWAY_KEY, "metre", "second"]
    accident_points = accidents.where(
        all_populated(*HIGHWAY_KEY) & all_not_null("km", "data_inversa", "horario")
    ).select(
        "id_accidente",
        *HIGHWAY_KEY,
        F.expr("bigint(km * 1000) AS metre"),
        wall_clock_seconds(to_timestamp_ntz()).alias("second"),
    )
    distinct_points = accident_points.groupBy(*point_key).agg(
        F.min("id_accidente").alias("id")
    )
    return salted_join(
        accident_points,
        _find_latest_nearby(distinct_points, max_metres, max_seconds),
        point_key,
        "inner",
    ).selectExpr(
        "id_accidente",
        "-previous.negated_id AS previous_id",
        "second - previous.second AS gap_seconds",
        "CAST(abs(metre - previous.metre) * 0.001 AS DECIMAL(10,3)) AS gap_km",
    )


def _find_latest_nearby(
    points: DataFrame, max_metres: int, max_seconds: int
) -> DataFrame:
    """Find each distinct point's latest nearby `previous` point, if any, using windows instead of a self-join.

    Each highway is binned into tiles of `max_metres` by `max_seconds`. A point emits one query row (`asks`)
    in its own tile and a candidate row in each of the six tiles within its range. All points in a tile are
    within range of each other, so a candidate can only be the match at the tile's first query timestamp after
    its own (`asked_at`): for any later query, the points at that timestamp are more recent. Among the rows
    with the same `asked_at`, a running maximum from each end of the tile finds the latest candidate in range.
    """
    tile_offsets = [
        (0, 0, True),
        *(
            (distance_offset, time_offset, False)
            for distance_offset in (-1, 0, 1)
            for time_offset in (0, 1)
        ),
    ]
    offsets_sql = ", ".join(
        f"({distance_offset}, {time_offset}, {is_query})"
        for distance_offset, time_offset, is_query in tile_offsets
    )
    tiled_points = points.selectExpr(
        "*", f"inline(array({offsets_sql})) AS (along, later, asks)"
    ).selectExpr(
        "*",
        f"floor(metre / {max_metres}) + along AS stretch",
        f"floor(second / {max_seconds}) + later AS period",
    )
    tile_key = [*HIGHWAY_KEY, "stretch", "period"]
    latest_first_window = Window.partitionBy(*tile_key).orderBy(
        F.desc("second"), "asks"
    )
    with_query_time = tiled_points.withColumn(
        "asked_at", F.min(F.expr("IF(asks, second, NULL)")).over(latest_first_window)
    )
    within_time_limit = with_query_time.where(
        F.col("asked_at") - F.col("second") <= max_seconds
    )

    query_window = Window.partitionBy(*tile_key, "asked_at")
    candidate_sql = "struct(second, -id AS negated_id, metre)"
    latest_behind = F.max(
        F.expr(f"IF(NOT asks AND along >= 0, {candidate_sql}, NULL)")
    ).over(query_window.orderBy(F.expr(f"metre + IF(asks, 0, {max_metres})").desc()))
    latest_ahead = F.max(F.expr(f"IF(along < 0, {candidate_sql}, NULL)")).over(
        query_window.orderBy(F.expr(f"metre - IF(asks, 0, {max_metres})"))
    )
    with_previous = within_time_limit.withColumn(
        "previous", F.greatest(latest_behind, latest_ahead)
    )
    return with_previous.where("asks AND previous IS NOT NULL").select(
        *HIGHWAY_KEY, "metre", "second", "previous"
    )
