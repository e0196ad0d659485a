"""Dashboard datasets: filter choices, slice snapshots, KPIs and map layers.

A slice is one year, quarter and payment type. Unset slice parameters take
the dashboard's defaults, each chosen on its own from the paired state table:
the latest year, the lowest quarter and the first payment type in binary
order. Boundary features come from the `state_boundaries` table beside the
extracts; state points are the plain vertex means of their features, with a
fixed fallback point for states without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import color_ramp, elevation, fixed2, round_half_even, thousands
from ledgerlens.functions.text import clean_name, first_present, strip_blanks, title_case
from ledgerlens.operators.geometry import (
    DISPLAY_NAME_KEYS,
    axis_flags,
    normalize_features,
    region_centroids,
    state_centroids,
)
from ledgerlens.operators.ranking import groups_at, largest_first, top_k
from ledgerlens.operators.joins import paired_sums
from ledgerlens.plans.model import DISTRICT_KEYS, STATE_KEYS, PaymentsModel
from ledgerlens.plans.tables import table_store
from ledgerlens.schemas import DISTRICT_TRANSACTIONS
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.extracts import read_boundary_documents, read_boundary_table

FALLBACK_LON = 78.9629  # map point of a state without a boundary feature
FALLBACK_LAT = 22.5937
AREA_HEIGHT_CAP = 50000.0  # extrusion scale of the area map
POINT_HEIGHT_CAP = 20000.0  # pillar scale of the point map

SLICE_SUMS = {"total_amount": "amount", "total_transactions": "trans_counts"}


# -- boundaries ------------------------------------------------------------------

def boundary_features(spark: SparkSession, source: str, keep_json: bool = False) -> DataFrame:
    return normalize_features(read_boundary_table(spark, source), keep_json=keep_json)


def load_boundaries(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Normalises the boundary features and stores the feature table."""
    features = boundary_features(spark, source)
    return table_store(spark, source, store).replace(features, "boundary_features")


def import_boundary_documents(spark: SparkSession, folder: str, names: list[str], store: str | None = None) -> DataFrame:
    """Imports GeoJSON documents into the normalised feature table, which a rerun replaces.

    Features that cannot be used are left out but keep their numbers. A missing document raises
    before the table changes.
    """
    features = normalize_features(read_boundary_documents(spark, folder, names), carried=["source"])
    return table_store(spark, folder, store).replace(features, "imported_boundaries")


def boundary_axis_flags(spark: SparkSession, source: str) -> DataFrame:
    """Each feature's first vertex and whether it looks latitude-first."""
    return axis_flags(read_boundary_table(spark, source)).orderBy("feature_no")


def boundary_centroids(spark: SparkSession, source: str) -> DataFrame:
    """One point per region key: the vertex mean of its feature with the largest number."""
    return region_centroids(boundary_features(spark, source)).orderBy("region_key")


# -- slice selection ----------------------------------------------------------------

def paired_periods(model: PaymentsModel) -> DataFrame:
    """Transaction rows of periods that also have brand rows (the rows ST holds)."""
    return model.paired_state_trans()


def slice_frame(model: PaymentsModel, year=None, quarter=None, trans_type=None) -> DataFrame:
    """The slice as one row (_year, _quarter, _type); unset values take the defaults.

    One global aggregate over the paired rows, so it is computed once and
    joined where needed rather than repeated inside every expression.
    """
    rows = paired_periods(model)
    return rows.agg(
        (F.lit(int(year)) if year is not None else F.max("year")).cast("int").alias("_year"),
        (F.lit(int(quarter)) if quarter is not None else F.min("quarter")).cast("int").alias("_quarter"),
        (F.lit(trans_type) if trans_type is not None else F.min("trans_type")).alias("_type"))


def _in_slice(df: DataFrame, slice_row: DataFrame, with_type: bool) -> DataFrame:
    cols = ["_year", "_quarter"] + (["_type"] if with_type else [])
    cond = (F.col("year") == F.col("_year")) & (F.col("quarter") == F.col("_quarter"))
    if with_type:
        cond = cond & (F.col("trans_type") == F.col("_type"))
    # The slice is a single row: a broadcast of proven size.
    return df.join(F.broadcast(slice_row.select(*cols)), cond, "left_semi")


def slice_rows(model: PaymentsModel, year=None, quarter=None, trans_type=None) -> tuple[DataFrame, DataFrame]:
    """Transaction and brand rows of one slice.

    Given values filter the scans directly (pushed down to parquet); defaults
    come from `slice_frame` through a one-row semi join.
    """
    trans, users = model.state_trans(), model.state_users()
    if year is not None and quarter is not None and trans_type is not None:
        period = (F.col("year") == F.lit(int(year))) & (F.col("quarter") == F.lit(int(quarter)))
        return trans.where(period & (F.col("trans_type") == F.lit(trans_type))), users.where(period)
    chosen = slice_frame(model, year, quarter, trans_type)
    return _in_slice(trans, chosen, True), _in_slice(users, chosen, False)


def slice_defaults(spark: SparkSession, source: str) -> DataFrame:
    """The default year, quarter and payment type as one row; null where ST has no value."""
    return slice_frame(PaymentsModel(spark, source)).toDF("year", "quarter", "trans_type")


def filter_options(spark: SparkSession, source: str) -> DataFrame:
    """Selectable years, quarters and payment types of ST, each default marked, from one pass over ST."""
    def choice(dimension: str, place: Column) -> Column:
        value = F.col(dimension).cast("string")
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"), place.alias("place"))

    choices = F.array(choice("year", -F.col("year")), choice("quarter", F.col("quarter")), choice("trans_type", F.lit(0)))
    rows = paired_periods(PaymentsModel(spark, source)).select(F.explode(choices).alias("c")).select("c.*")
    # Distinct values are few: periods of the calendar and spellings of the payment types.
    first = F.row_number().over(Window.partitionBy("dimension").orderBy("place", "value")) == 1
    return rows.where("value IS NOT NULL").distinct().select("dimension", "value", first.alias("is_default")).orderBy("dimension", "value")


# -- snapshots -------------------------------------------------------------------

def _with_points(totals: DataFrame, spark: SparkSession, source: str) -> DataFrame:
    points = state_centroids(boundary_features(spark, source)).select(
        F.col("states").alias("_point_states"), "lon", "lat")
    # One row per region name; adaptive execution broadcasts it when small.
    joined = totals.join(points, F.col("states") == F.col("_point_states"), "left")
    return joined.drop("_point_states").withColumns({
        "lon": F.coalesce("lon", F.lit(FALLBACK_LON)),
        "lat": F.coalesce("lat", F.lit(FALLBACK_LAT)),
    })


def _zero_filled(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "total_amount": F.coalesce("total_amount", F.lit(0.0)),
        "total_transactions": F.coalesce("total_transactions", F.lit(0).cast("long")),
    })


def state_snapshot(spark: SparkSession, source: str, year: int | None = None, quarter: int | None = None,
                   trans_type: str | None = None) -> DataFrame:
    """Per-state amount and transactions of one slice, with each state's map point."""
    model = PaymentsModel(spark, source)
    trans, users = slice_rows(model, year, quarter, trans_type)
    totals = _zero_filled(paired_sums(trans, users, STATE_KEYS, ["states"], SLICE_SUMS))
    out = _with_points(totals, spark, source)
    return out.select("states", "total_amount", "total_transactions", "lon", "lat").orderBy(
        *largest_first("total_amount", ["states"]))


def all_slice_snapshots(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """The snapshot of every year, quarter and payment type at once, stored by year.

    One pass over the extracts: the same pair-free sums as `state_snapshot`,
    grouped by the slice columns as well.
    """
    model = PaymentsModel(spark, source)
    totals = _zero_filled(model.state_totals(["year", "quarter", "trans_type", "states"], SLICE_SUMS))
    out = _with_points(totals, spark, source).select(
        "year", "quarter", "trans_type", "states", "total_amount", "total_transactions", "lon", "lat")
    return table_store(spark, source, store).replace(out, "slice_snapshots", partition_by=["year"])


def top_states_in_slice(spark: SparkSession, source: str, year: int | None = None, quarter: int | None = None,
                        trans_type: str | None = None, k: int = 10) -> DataFrame:
    """The k states with the largest amount in one slice."""
    snap = state_snapshot(spark, source, year, quarter, trans_type)
    return top_k(snap, "total_amount", k, ["states"])


def top_districts_in_slice(spark: SparkSession, source: str, year: int | None = None,
                           quarter: int | None = None, k: int = 10) -> DataFrame:
    """The k districts with the largest amount in one year and quarter (type does not apply)."""
    model = PaymentsModel(spark, source)
    if year is not None and quarter is not None:
        totals = model.district_totals(["states", "district"], SLICE_SUMS, year=year, quarter=quarter)
    else:
        chosen = slice_frame(model, year, quarter, "")
        trans = _in_slice(model.district_trans(), chosen, False)
        users = _in_slice(model.district_users(), chosen, False)
        totals = paired_sums(trans, users, DISTRICT_KEYS, ["states", "district"], SLICE_SUMS)
    out = _zero_filled(totals).select("states", "district", "total_amount", "total_transactions")
    return top_k(out, "total_amount", k, ["states", "district"])


def slice_kpis(spark: SparkSession, source: str, year: int | None = None, quarter: int | None = None,
               trans_type: str | None = None) -> DataFrame:
    """Headline figures of one slice and their display text; one row."""
    snap = state_snapshot(spark, source, year, quarter, trans_type)
    leader = F.min_by("states", F.struct((-F.col("total_amount")).alias("a"), F.col("states").alias("s")))
    k = snap.agg(
        F.coalesce(F.sum("total_transactions"), F.lit(0).cast("long")).alias("total_transactions"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.when(F.count(F.lit(1)) == 0, F.lit("")).otherwise(leader).alias("top_state"))
    avg = F.when(F.col("total_transactions") != 0,
                 F.col("total_amount") / F.col("total_transactions")).otherwise(F.lit(0.0))
    k = k.withColumn("avg_value", avg)
    return k.select(
        "total_transactions", "total_amount", "avg_value", "top_state",
        thousands("total_transactions").alias("transactions_text"),
        F.concat(fixed2(F.col("total_amount") / F.lit(1e9)), F.lit(" B")).alias("amount_text"),
        fixed2("avg_value", grouped=True).alias("average_text"))


# -- map layers ------------------------------------------------------------------------

def _pinned_snapshot(spark: SparkSession, source: str, year, quarter, trans_type) -> DataFrame:
    """The snapshot, computed once for a layer's rows and their range. It has one row for each state."""
    ensure_checkpoint_dir(spark)
    return state_snapshot(spark, source, year, quarter, trans_type).checkpoint()


def _with_amount_range(df: DataFrame, snap: DataFrame) -> DataFrame:
    """Adds _lo and _hi, the least and greatest slice amount (0 and 1 when empty)."""
    stats = snap.agg(F.coalesce(F.min("total_amount"), F.lit(0.0)).alias("_lo"),
                     F.coalesce(F.max("total_amount"), F.lit(1.0)).alias("_hi"))
    # A global aggregate is one row: a broadcast of proven size, joined on a constant key.
    stats = stats.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one").drop("_one")


def _ramp(a: Column, lo: Column, hi: Column) -> Column:
    span = F.greatest(F.lit(1.0), hi - lo)
    return color_ramp((a - lo) / span)


def choropleth_data(spark: SparkSession, source: str, year: int | None = None, quarter: int | None = None,
                    trans_type: str | None = None) -> DataFrame:
    """Slice totals paired with the boundary features whose cleaned key names the state."""
    snap = state_snapshot(spark, source, year, quarter, trans_type)
    feats = boundary_features(spark, source).select("feature_no", clean_name("region_key").alias("_key"))
    out = snap.join(feats, F.col("states") == F.col("_key"), "inner")
    return out.select("states", "feature_no", "total_amount", "total_transactions").orderBy("states", "feature_no")


def _display_raw() -> Column:
    # Consults the display keys, then the region key (db_name as stored or derived).
    first = F.nullif(first_present(F.col("properties"), DISPLAY_NAME_KEYS), F.lit(""))
    return F.coalesce(first, F.nullif(F.col("region_key"), F.lit("")), F.lit(""))


def _area_rows(spark: SparkSession, source: str, year, quarter, trans_type, keep_json: bool) -> DataFrame:
    snap = _pinned_snapshot(spark, source, year, quarter, trans_type)
    feats = boundary_features(spark, source, keep_json=keep_json).withColumn("_raw", _display_raw())
    feats = feats.withColumn("_match", clean_name("_raw"))
    right = snap.select(F.col("states").alias("_states"), "total_amount", "total_transactions")
    joined = _with_amount_range(feats.join(right, F.col("_match") == F.col("_states"), "left"), snap)
    a = F.coalesce(F.col("total_amount"), F.lit(0.0))
    lo, hi = F.col("_lo"), F.col("_hi")
    return joined.withColumns({
        "display_name": title_case(strip_blanks("_raw")),
        "matched": F.col("_states").isNotNull(),
        "amount": round_half_even(a, 2),
        "transactions": F.coalesce(F.col("total_transactions"), F.lit(0).cast("long")),
        "fill_color": _ramp(a, lo, hi),
        "elevation": elevation(a, hi, AREA_HEIGHT_CAP),
    })


AREA_COLUMNS = ["feature_no", "display_name", "matched", "amount", "transactions", "fill_color", "elevation"]


def area_layer(spark: SparkSession, source: str, year: int | None = None, quarter: int | None = None,
               trans_type: str | None = None) -> DataFrame:
    """Per boundary feature: display name, slice amount and transactions, colour and height."""
    rows = _area_rows(spark, source, year, quarter, trans_type, keep_json=False)
    return rows.select(*AREA_COLUMNS).orderBy("feature_no")


def point_layer(spark: SparkSession, source: str, year: int | None = None, quarter: int | None = None,
                trans_type: str | None = None) -> DataFrame:
    """Per state of a slice: a titled name, map point, amount, colour and pillar height."""
    snap = _pinned_snapshot(spark, source, year, quarter, trans_type)
    a, lo, hi = F.col("total_amount"), F.col("_lo"), F.col("_hi")
    return _with_amount_range(snap, snap).select(
        "states", title_case("states").alias("state"), "lon", "lat",
        a.alias("amount"), F.col("total_transactions").alias("transactions"),
        _ramp(a, lo, hi).alias("color"), elevation(a, hi, POINT_HEIGHT_CAP).alias("elev"),
    ).orderBy("states")


def _geometry_json() -> Column:
    gtype = F.col("geom_type")
    coords = (F.when(gtype == "Polygon", F.to_json(F.coalesce(F.try_element_at("polygons", F.lit(1)),
                                                               F.array().cast("array<array<array<double>>>"))))
              .when(gtype == "MultiPolygon", F.to_json("polygons"))
              .when(gtype == "Point", F.to_json("point"))
              .otherwise(F.lit("null")))
    head = F.to_json(F.struct(gtype.alias("type")), {"ignoreNullFields": "false"})
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"coordinates":'), coords, F.lit("}"))


def _properties_json() -> Column:
    added = F.to_json(F.struct(
        F.col("display_name").alias("state_name"), "display_name", "amount", "transactions",
        "fill_color", "elevation"))
    original = F.regexp_replace(F.coalesce("properties_json", F.lit("{}")), r"\s*\}\s*$", "")
    empty = F.regexp_replace(original, r"\s", "") == "{"
    # Added keys come last, so they win over original keys of the same name.
    return F.when(empty, added).otherwise(
        F.concat(original, F.lit(","), F.substring(added, 2, 1 << 30)))


def enriched_features(spark: SparkSession, source: str, year: int | None = None, quarter: int | None = None,
                      trans_type: str | None = None) -> DataFrame:
    """feature_no and the feature as GeoJSON text with the slice's measures in its properties."""
    rows = _area_rows(spark, source, year, quarter, trans_type, keep_json=True)
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), _geometry_json(),
                       F.lit(',"properties":'), _properties_json(), F.lit("}"))
    return rows.select("feature_no", feature.alias("feature"))


def write_enriched_features(spark: SparkSession, source: str, year: int | None = None,
                            quarter: int | None = None, trans_type: str | None = None,
                            store: str | None = None) -> DataFrame:
    """Writes the enriched features as GeoJSON lines and returns them."""
    out = enriched_features(spark, source, year, quarter, trans_type)
    tables = table_store(spark, source, store)
    written = tables.replace(out, "enriched_features_rows")
    written.select("feature").write.mode("overwrite").text(f"{tables.root}/enriched_features_geojson")
    return written.orderBy("feature_no")


# -- paging ---------------------------------------------------------------------------

def page_district_rows(spark: SparkSession, source: str, year: int = 2022, page: int = 1,
                       size: int = 20) -> DataFrame:
    """One page of the district table for a year, in a fixed full-row order.

    Counts per district tell which districts the page shows; only their rows are paired and
    sorted, so a page far behind costs as much as the first one.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    dt = PaymentsModel(spark, source).district_transactions(year)
    shown, skipped = groups_at(dt.groupBy("states", "district").count(), ["states", "district"], (page - 1) * size, size)
    order = [F.asc_nulls_first(c) for c in
             ("states", "district", "quarter", "trans_counts", "amount", "registered_user_counts")]
    shown = F.broadcast(shown.toDF("_states", "_district"))  # at most `size` districts
    rows = dt.join(shown, dt["states"].eqNullSafe(shown["_states"]) & dt["district"].eqNullSafe(shown["_district"]), "left_semi")
    return rows.orderBy(*order).offset(skipped).limit(size).select(*DISTRICT_TRANSACTIONS.fieldNames())
