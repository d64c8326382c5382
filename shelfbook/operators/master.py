"""Master data: products, partners and stock sites.

Form values are trimmed and defaulted; a request updates the row it names
by id, else inserts a new one.  Uniqueness rules (product code, partner
type and name, warehouse name, bin code per warehouse) are checked against
the stored rows and against earlier accepted requests of the same batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.functions.labels import ITEM_TYPE_LABELS
from shelfbook.functions.text import clean_text
from shelfbook.operators.common import default_warehouse_id
from shelfbook.operators.ids import add_base
from shelfbook.operators.postings import DEC, ts

DEFAULT_UNIT = "件"  # unit of a product form without one
DEFAULT_WAREHOUSE = "默认仓"  # name of the seeded warehouse
DEFAULT_LOCATION = "默认库位"  # code of the seeded bin
PARTNER_TYPES = ("customer", "supplier")


@dataclass
class MasterChanges:
    verdicts: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def _text(c: str) -> Column:
    return clean_text(F.col(c))


def _num(c: str, dtype: str = DEC) -> Column:
    return F.coalesce(clean_text(F.col(c).cast("string")).try_cast(dtype), F.lit(0).cast(dtype))


def _uniqueness(req: DataFrame, stored: DataFrame, keys: list[str], valid: Column) -> DataFrame:
    """Add ``_dup``: the key is held by another stored row or an earlier valid request."""
    holders = stored.select(*keys, F.col("id").alias("_holder"))
    req = req.join(holders, keys, "left")
    first = req.filter(valid).groupBy(*keys).agg(F.min("seq").alias("_first"))
    req = req.join(first, keys, "left")
    other = F.col("_holder").isNotNull() & (F.coalesce(F.col("id"), F.lit(-1)) != F.col("_holder"))
    return req.withColumn("_dup", other | (F.col("_first") < F.col("seq")))


def upsert_items(requests: DataFrame, products: DataFrame, warehouses: DataFrame,
                 as_of: datetime) -> MasterChanges:
    """Insert or update products from forms.

    ``requests``: ``seq, id (null for a new product), item_code, item_name,
    item_type, unit, sku, barcode, platform_sku, spec, category, supplier_id,
    default_warehouse_id, safety_stock, purchase_price, cost_price,
    sale_price, lead_days, is_active``.  Code, name and a known type are
    required; a code held by another product is refused; an id that names no
    product is refused.
    """
    fb = F.broadcast(default_warehouse_id(warehouses))
    req = (requests.crossJoin(fb)
           .withColumn("item_code", _text("item_code")).withColumn("item_name", _text("item_name"))
           .withColumn("item_type", _text("item_type")))
    missing = ((F.col("item_code") == "") | (F.col("item_name") == "")
               | ~F.col("item_type").isin(*ITEM_TYPE_LABELS))
    known = products.select(F.col("id"), F.lit(True).alias("_exists"), "created_at",
                            "bom", F.col("is_producible").alias("_prod"), F.col("is_sellable").alias("_sell"),
                            F.col("is_packaging").alias("_pack"),
                            F.col("default_location_id").alias("_bin"), F.col("note").alias("_note"))
    req = req.join(known, "id", "left")
    valid = ~missing & (F.col("id").isNull() | F.col("_exists").isNotNull())
    req = _uniqueness(req, products, ["item_code"], valid)
    reason = (F.when(missing, F.lit("missing_fields"))
              .when(F.col("id").isNotNull() & F.col("_exists").isNull(), F.lit("not_found"))
              .when(F.col("_dup"), F.lit("duplicate_code")))
    judged = req.withColumn("reason", reason)
    verdicts = judged.select("seq", "id", "item_code",
                             F.when(F.col("reason").isNotNull(), "rejected")
                             .when(F.col("id").isNull(), "inserted").otherwise("updated")
                             .alias("status"), "reason")
    ok = add_base(judged.filter(F.col("reason").isNull()), products, "_base")
    now = ts(as_of)

    def opt(c):
        return F.nullif(_text(c), F.lit(""))

    rows = ok.select(
        F.coalesce("id", F.col("_base") + F.col("seq")).alias("id"), "item_code", "item_name",
        "item_type", opt("category").alias("category"),
        F.coalesce(opt("unit"), F.lit(DEFAULT_UNIT)).alias("unit"), opt("sku").alias("sku"),
        opt("barcode").alias("barcode"), opt("spec").alias("spec"),
        F.coalesce("default_warehouse_id", "fallback_warehouse_id").alias("default_warehouse_id"),
        F.col("_bin").alias("default_location_id"),
        opt("platform_sku").alias("platform_sku"), F.col("supplier_id").cast("long"),
        _num("lead_days", "int").alias("lead_days"),
        F.coalesce("_prod", F.lit(False)).alias("is_producible"),
        F.coalesce("_pack", F.col("item_type") == "packaging").alias("is_packaging"),
        F.coalesce("_sell", F.col("item_type") == "finished").alias("is_sellable"),
        F.coalesce(F.col("is_active").cast("boolean"), F.lit(True)).alias("is_active"),
        _num("safety_stock").alias("safety_stock"), _num("purchase_price").alias("purchase_price"),
        _num("cost_price").alias("cost_price"), _num("sale_price").alias("sale_price"),
        F.col("_note").alias("note"), F.coalesce("created_at", now).alias("created_at"),
        now.alias("updated_at"),
        F.coalesce("bom", F.array().cast(products.schema["bom"].dataType)).alias("bom"))
    return MasterChanges(verdicts, {"products": rows.select(*products.columns)})


def upsert_partners(requests: DataFrame, partners: DataFrame, as_of: datetime) -> MasterChanges:
    """Insert or update partners (``seq, id, partner_type, name, phone,
    contact_name, address, note, is_active``); (type, name) is unique."""
    req = (requests.withColumn("partner_type", _text("partner_type"))
           .withColumn("name", _text("name")))
    bad = ~F.col("partner_type").isin(*PARTNER_TYPES) | (F.col("name") == "")
    known = partners.select("id", F.lit(True).alias("_exists"), "created_at")
    req = req.join(known, "id", "left")
    valid = ~bad & (F.col("id").isNull() | F.col("_exists").isNotNull())
    req = _uniqueness(req, partners, ["partner_type", "name"], valid)
    reason = (F.when(~F.col("partner_type").isin(*PARTNER_TYPES), F.lit("bad_partner_type"))
              .when(F.col("name") == "", F.lit("missing_name"))
              .when(F.col("id").isNotNull() & F.col("_exists").isNull(), F.lit("not_found"))
              .when(F.col("_dup"), F.lit("duplicate_name")))
    judged = req.withColumn("reason", reason)
    verdicts = judged.select("seq", "id", "partner_type", "name",
                             F.when(F.col("reason").isNotNull(), "rejected")
                             .when(F.col("id").isNull(), "inserted").otherwise("updated")
                             .alias("status"), "reason")
    ok = add_base(judged.filter(F.col("reason").isNull()), partners, "_base")
    now = ts(as_of)
    rows = ok.select(
        F.coalesce("id", F.col("_base") + F.col("seq")).alias("id"), "partner_type", "name",
        *[F.nullif(_text(c), F.lit("")).alias(c) for c in ("phone", "contact_name", "address",
                                                          "note")],
        F.coalesce(F.col("is_active").cast("boolean"), F.lit(True)).alias("is_active"),
        F.coalesce("created_at", now).alias("created_at"), now.alias("updated_at"))
    return MasterChanges(verdicts, {"partners": rows.select(*partners.columns)})


def register_sites(requests: DataFrame, warehouses: DataFrame, as_of: datetime) -> MasterChanges:
    """Insert warehouses and bins (``seq, warehouse_name, location_code, note``).

    A blank warehouse name is refused; a new name creates a warehouse, a
    known one is reused for a new bin and refused without one.  A non-blank bin code unique within its warehouse is
    added.  When there is no warehouse at all, the default pair is seeded
    first.  Returns the re-stated warehouse rows with their bins.
    """
    spark = requests.sparkSession
    now = ts(as_of)
    loc_type = warehouses.schema["locations"].dataType
    seed = (spark.range(1).crossJoin(warehouses.agg(F.count(F.lit(1)).alias("_n")))
            .filter(F.col("_n") == 0)
            .select(F.lit(1).cast("long").alias("id"), F.lit(DEFAULT_WAREHOUSE).alias("name"),
                    F.lit(None).cast("string").alias("note"), F.lit(True).alias("is_active"),
                    now.alias("created_at"), now.alias("updated_at"),
                    F.array(F.struct(F.lit(1).cast("long").alias("id"),
                                     F.lit(DEFAULT_LOCATION).alias("location_code"),
                                     F.lit(None).cast("string").alias("note"),
                                     F.lit(True).alias("is_active"))).cast(loc_type)
                    .alias("locations")))
    sites = warehouses.unionByName(seed)
    req = (requests.withColumn("warehouse_name", _text("warehouse_name"))
           .withColumn("location_code", _text("location_code")))
    by_name = sites.groupBy(F.col("name").alias("warehouse_name")).agg(
        F.min("id").alias("warehouse_id"))
    req = req.join(by_name, "warehouse_name", "left").withColumn("_known", F.col("warehouse_id").isNotNull())
    new_wh = (req.filter((F.col("warehouse_name") != "") & F.col("warehouse_id").isNull())
              .groupBy("warehouse_name").agg(F.min("seq").alias("_first")))
    new_wh = add_base(new_wh, sites, "_base").withColumn("_new_id", F.col("_base") + F.col("_first"))
    req = (req.join(new_wh.select("warehouse_name", "_new_id", "_first"), "warehouse_name", "left")
           .withColumn("warehouse_id", F.coalesce("warehouse_id", "_new_id")))
    bins = (sites.select(F.col("id").alias("warehouse_id"), F.explode("locations").alias("l"))
            .select("warehouse_id", F.col("l.location_code").alias("location_code"),
                    F.lit(True).alias("_bin_exists")).distinct())
    req = req.join(bins, ["warehouse_id", "location_code"], "left")
    first_bin = (req.filter((F.col("location_code") != "") & F.col("_bin_exists").isNull())
                 .groupBy("warehouse_id", "location_code").agg(F.min("seq").alias("_first_bin")))
    req = req.join(first_bin, ["warehouse_id", "location_code"], "left")
    reason = (F.when(F.col("warehouse_name") == "", F.lit("missing_name"))
              .when((F.col("location_code") == "") & (F.col("_known") | (F.col("_first") < F.col("seq"))),
                    F.lit("duplicate_warehouse"))
              .when((F.col("location_code") != "")
                    & (F.col("_bin_exists") | (F.col("_first_bin") < F.col("seq"))),
                    F.lit("duplicate_location")))
    judged = req.withColumn("reason", reason)
    verdicts = judged.select("seq", "warehouse_name", "location_code", "warehouse_id",
                             F.when(F.col("reason").isNull(), "registered").otherwise("rejected")
                             .alias("status"), "reason")
    all_bins = sites.select(F.explode("locations").alias("l")).select(F.col("l.id").alias("id"))
    added = add_base(judged.filter(F.col("reason").isNull() & (F.col("location_code") != "")),
                     all_bins, "_base_bin")
    added_bins = (added.groupBy("warehouse_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("seq"), (F.col("_base_bin") + F.col("seq")).alias("id"),
        F.col("location_code"), F.nullif(_text("note"), F.lit("")).alias("note"),
        F.lit(True).alias("is_active")))).alias("_add")))
    fresh = new_wh.select(F.col("_new_id").alias("id"), F.col("warehouse_name").alias("name"),
                          F.lit(None).cast("string").alias("note"), F.lit(True).alias("is_active"),
                          now.alias("created_at"), now.alias("updated_at"),
                          F.array().cast(loc_type).alias("locations"))
    touched = sites.unionByName(fresh).join(added_bins.withColumnRenamed("warehouse_id", "id"),
                                            "id", "left")
    merged = touched.select(
        "id", "name", "note", "is_active", "created_at",
        F.when(F.col("_add").isNotNull(), now).otherwise(F.col("updated_at")).alias("updated_at"),
        F.concat(F.col("locations"), F.coalesce(F.transform("_add", lambda b: F.struct(
            b["id"].alias("id"), b["location_code"].alias("location_code"),
            b["note"].alias("note"), b["is_active"].alias("is_active"))).cast(loc_type),
            F.array().cast(loc_type))).alias("locations"))
    return MasterChanges(verdicts, {"warehouses": merged.select(*warehouses.columns)})
