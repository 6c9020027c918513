"""Municipality coordinates from the geographic API replies, and map-ready reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from civiclake import vocabulary as V
from civiclake.functions.jsonfields import is_json_array, json_number_or_decimal_text
from civiclake.operators.materialize import materialize

COORDINATES_SCHEMA = StructType(
    [
        StructField("codigo_ibge", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
    ]
)

EARTH_RADIUS_KM = 6371.0088


def has_municipality_list(municipality_lists: DataFrame, state: str = V.HOME_STATE) -> bool:
    """Whether the state's list was fetched and can be read."""
    return not municipality_lists.where((F.col("state_code") == state) & (F.col("status") == 200) & is_json_array(F.col("body"))).isEmpty()


def requested_municipalities(municipality_lists: DataFrame, state: str = V.HOME_STATE) -> DataFrame:
    """Municipality ids of the state's list reply: (municipality_id); empty when the reply
    failed or is not a JSON array."""
    st = municipality_lists.where((F.col("state_code") == state) & (F.col("status") == 200) & is_json_array(F.col("body")))
    items = st.select(F.explode(F.from_json("body", "array<string>")).alias("m"))  # an odd element leaves the others readable
    ids = items.select(F.get_json_object("m", "$.id").try_cast("bigint").alias("municipality_id"))
    return ids.where("municipality_id is not null")


def microregion_members(municipality_lists: DataFrame, state: str = V.HOME_STATE) -> DataFrame:
    """(city_ibge_code, microregion, name) for the state's municipalities; the name is that of the microregion's first one."""
    lists = municipality_lists.where((F.col("state_code") == state) & (F.col("status") == 200) & is_json_array(F.col("body")))
    listed = lists.select(F.posexplode(F.from_json("body", "array<string>")).alias("pos", "m")).select(
        "pos",
        F.get_json_object("m", "$.id").try_cast("bigint").alias("city_ibge_code"),
        F.get_json_object("m", "$.microrregiao.id").try_cast("bigint").alias("microregion"),
        F.get_json_object("m", "$.microrregiao.nome").alias("name"),
    )
    listed = listed.where("city_ibge_code is not null and microregion is not null")
    members = listed.groupBy("city_ibge_code").agg(F.min(F.struct("pos", "microregion", "name")).alias("m")).select("city_ibge_code", "m.*")
    names = members.groupBy("microregion").agg(F.min(F.struct("pos", "name"))["name"].alias("name"))
    return members.select("city_ibge_code", "microregion").join(names, "microregion")


def station_outcomes(municipality_lists: DataFrame, station_replies: DataFrame, state: str = V.HOME_STATE) -> DataFrame:
    """Each requested municipality with its reply's first station, or the reason it is rejected.

    Columns: municipality_id, reason (NULL when accepted), codigo_ibge, latitude, longitude.
    """
    ids = requested_municipalities(municipality_lists, state)
    replies = station_replies.select("municipality_id", "status", "body")
    j = ids.join(replies, "municipality_id", "left")
    first = F.get_json_object("body", "$[0]")
    nonempty = is_json_array(F.col("body")) & (F.size(F.from_json("body", "array<string>")) > 0)
    has_municipio = F.get_json_object(first, "$.municipio").isNotNull()
    reason = (
        F.when(F.col("status").isNull(), "no_reply")
        .when(F.col("status") != 200, "bad_status")
        .when(~nonempty, "empty_or_invalid")
        .when(~has_municipio, "no_municipio")
    )
    return j.select(
        "municipality_id",
        reason.alias("reason"),
        F.get_json_object(first, "$.municipio.geocodigo").alias("codigo_ibge"),
        json_number_or_decimal_text(first, "latitude").alias("latitude"),
        json_number_or_decimal_text(first, "longitude").alias("longitude"),
    )


def build_municipality_coordinates(municipality_lists: DataFrame, station_replies: DataFrame, state: str = V.HOME_STATE) -> DataFrame:
    """Coordinates table: one row per municipality whose first listed station is usable.

    The code comes from the station's municipality (even when it differs from the request);
    rows are neither deduplicated nor range-checked.
    """
    o = station_outcomes(municipality_lists, station_replies, state)
    return o.where(F.col("reason").isNull()).select("codigo_ibge", "latitude", "longitude")


def coordinate_rejects(municipality_lists: DataFrame, station_replies: DataFrame, state: str = V.HOME_STATE) -> DataFrame:
    """Requested municipalities without a coordinates row, with the reason."""
    o = station_outcomes(municipality_lists, station_replies, state)
    return o.where(F.col("reason").isNotNull()).select("municipality_id", "reason")


def export_coordinates_csv(coords: DataFrame, path: str) -> str:
    """Write the table as comma CSV with a header; NULL is an empty field, values untrimmed."""
    (
        coords.select("codigo_ibge", "latitude", "longitude")
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_coordinates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back by position against the declared schema; a bad number becomes NULL."""
    return (
        spark.read.schema(COORDINATES_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def positions(coords: DataFrame) -> DataFrame:
    """Mean position of each code: (codigo_ibge, latitude, longitude); codes lacking either are dropped."""
    p = coords.where(F.col("codigo_ibge").isNotNull()).groupBy("codigo_ibge").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    )
    return p.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def notifications_with_coordinates(silver: DataFrame, coords: DataFrame) -> DataFrame:
    """Silver notification count per city code with the code's mean position (NULL if none)."""
    counts = silver.groupBy("cod_ibge_cidade").agg(F.count(F.lit(1)).alias("notifications"))
    pos = positions(coords)
    j = counts.join(pos, counts.cod_ibge_cidade.cast("string") == pos.codigo_ibge, "left")
    return j.select("cod_ibge_cidade", "notifications", "latitude", "longitude")


def grid_density_map(with_coords: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Cities and notifications per half-degree cell (south-west corner)."""
    p = with_coords.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    p = p.select(
        (F.floor(F.col("latitude") / cell_deg) * cell_deg).cast("double").alias("cell_south"),
        (F.floor(F.col("longitude") / cell_deg) * cell_deg).cast("double").alias("cell_west"),
        "notifications",
    )
    return p.groupBy("cell_south", "cell_west").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("notifications").cast("long").alias("notifications")
    )


def haversine_km(lat1: F.Column, lon1: F.Column, lat2: F.Column, lon2: F.Column) -> F.Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_neighbours(points: DataFrame, k: int = 5, cell_deg: float | None = None) -> DataFrame:
    """Exact k nearest other points by great-circle distance, ties by id text.

    ``points`` has (id, latitude, longitude). Points are bucketed on a grid; each point
    searches the block of cells within ``r`` of its own, and is final once it has ``k``
    candidates and its k-th distance is no larger than the shortest distance from the point
    to anything outside the block. Unfinished points retry with ``r`` doubled, so dense
    areas finish in the first round and sparse ones after a few. By default the cell side is
    chosen so that an average cell holds about ``k`` points. Output: (id, rank, neighbor,
    distance_km).
    """
    if cell_deg is None:
        box = points.agg(
            F.count(F.lit(1)), F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")
        ).first()
        n = box[0] or 0
        area = ((box[2] - box[1]) * (box[4] - box[3])) if n else 0.0
        cell_deg = max(1e-4, (area * k / n) ** 0.5) if n and area > 0 else 1.0
    pts = points.select(
        "id", "latitude", "longitude",
        F.floor(F.col("latitude") / cell_deg).cast("long").alias("ci"),
        F.floor(F.col("longitude") / cell_deg).cast("long").alias("cj"),
    ).transform(materialize)
    extent = pts.agg(F.min("ci"), F.max("ci"), F.min("cj"), F.max("cj")).first()
    if extent is None or extent[0] is None:
        return points.sparkSession.createDataFrame([], "id string, rank int, neighbor string, distance_km double")
    span = max(extent[1] - extent[0], extent[3] - extent[2]) + 1
    pending = pts
    done = []
    r = 1
    while True:
        covers_all = r >= span
        offs = F.sequence(F.lit(-r), F.lit(r))
        q = pending.select(
            F.col("id").alias("qid"), F.col("latitude").alias("qlat"), F.col("longitude").alias("qlon"),
            F.col("ci").alias("qci"), F.col("cj").alias("qcj"),
            F.explode(offs).alias("di"),
        ).select("*", F.explode(offs).alias("dj"))
        q = q.withColumn("ci", F.col("qci") + F.col("di")).withColumn("cj", F.col("qcj") + F.col("dj"))
        cand = q.join(pts, ["ci", "cj"]).where(F.col("id") != F.col("qid"))
        cand = cand.withColumn("d", haversine_km(F.col("qlat"), F.col("qlon"), F.col("latitude"), F.col("longitude")))
        w = Window.partitionBy("qid").orderBy("d", "id")
        top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        rad = F.lit(EARTH_RADIUS_KM)
        south = (F.col("qlat") - (F.col("qci") - r) * cell_deg)
        north = ((F.col("qci") + r + 1) * cell_deg - F.col("qlat"))
        west = (F.col("qlon") - (F.col("qcj") - r) * cell_deg)
        east = ((F.col("qcj") + r + 1) * cell_deg - F.col("qlon"))

        def meridian_gap(deg: F.Column) -> F.Column:
            return rad * F.asin(F.cos(F.radians("qlat")) * F.sin(F.radians(F.least(deg, F.lit(90.0)))))

        bound = F.least(rad * F.radians(south), rad * F.radians(north), meridian_gap(west), meridian_gap(east))
        summary = top.groupBy("qid").agg(
            F.count(F.lit(1)).alias("n"), F.max("d").alias("dk"), F.first(bound).alias("bound")
        )
        final_ids = summary.where(
            F.lit(covers_all) | ((F.col("n") >= k) & (F.col("dk") <= F.col("bound")))
        ).select("qid").transform(materialize)
        result = top.join(final_ids, "qid", "left_semi").select(
            F.col("qid").alias("id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("neighbor"),
            F.col("d").alias("distance_km"),
        ).transform(materialize)
        done.append(result)
        pending = pending.join(final_ids.withColumnRenamed("qid", "id"), "id", "left_anti").transform(materialize)
        if covers_all or pending.limit(1).count() == 0:
            break
        r *= 2
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def nearest_municipalities(coords: DataFrame, k: int = 5) -> DataFrame:
    """For each code with a position, its ``k`` nearest other codes (haversine km, ties by code)."""
    pos = positions(coords).withColumnRenamed("codigo_ibge", "id")
    nn = nearest_neighbours(pos, k)
    return nn.select(F.col("id").alias("codigo_ibge"), "rank", "neighbor", "distance_km")
