"""Keeping complaint records current from revision exports."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redress.config import BuildConfig
from redress.functions import clean_text, utc_date
from redress.operators import materialize
from redress.operators.history import changes_only, latest_versions
from redress.plans import dimensions
from redress.plans.fact import FACT_SCHEMA
from redress.plans.warehouse import Warehouse
from redress.sources.deltas import DeltaTable
from redress.sources.tables import REVISION_COLUMNS

RECORD_COLUMNS = [f.name for f in REVISION_COLUMNS.fields]
TRACKED = ["company_response_to_consumer", "timely_response", "date_sent_to_company", "state"]


def export_as_versions(export: DataFrame) -> DataFrame:
    """Export rows in the revision layout, with no export time (older than any revision)."""
    cols = [F.lit(None).cast("timestamp").alias(c) if c == "exported_at" else F.col(c)
            for c in RECORD_COLUMNS]
    return export.select(*cols)


def merge_revisions(export: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each complaint's latest known version(s), from the export and its revisions."""
    both = export_as_versions(export).unionByName(revisions.select(*RECORD_COLUMNS))
    return latest_versions(both, "complaint_id", "exported_at")


def version_hash(columns: list[str]) -> Column:
    """Hash of the values of ``columns``, which tells a NULL from every value and place."""
    absent = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return F.xxhash64(*columns, absent)


class ComplaintStore:
    """Stored complaint records, kept current from revision exports.

    A batch is appended as it is; the latest version of each complaint is found
    on reading. So a batch costs what it holds, an export may arrive in any
    order and number of deliveries, and a delivery or the whole load may be
    repeated after a stop. ``compact`` from time to time keeps reading quick.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = T.StructType([*REVISION_COLUMNS.fields, T.StructField("version", T.LongType())])
        self.table = DeltaTable(spark, f"{root.rstrip('/')}/records", schema)

    def initialize(self, export: DataFrame) -> None:
        """Load the base export; its versions are older than any revision."""
        self.apply(export_as_versions(export))

    def apply(self, batch: DataFrame) -> None:
        """Add revision rows. Rows without an id are left out."""
        shared = [c for c in RECORD_COLUMNS if c not in ("complaint_id", "exported_at")]
        self.table.append(batch.select(*RECORD_COLUMNS).where(F.col("complaint_id").isNotNull()).distinct()
                          .withColumn("version", version_hash(shared)))

    def versions(self, ids: DataFrame | None = None) -> DataFrame:
        """All versions ever delivered, optionally only those of ``ids``."""
        rows = self.table.read()
        return rows if ids is None else rows.join(ids, "complaint_id", "left_semi")

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Each complaint's latest version or versions."""
        return latest_versions(self.versions(ids).select(*RECORD_COLUMNS), "complaint_id", "exported_at")

    def applied(self) -> DataFrame:
        """Times of the revision exports of which something was loaded."""
        return self.table.read().select("exported_at").where(F.col("exported_at").isNotNull()).distinct()

    def compact(self) -> None:
        self.table.compact(distinct=True)


_LOAD_SCHEMA = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("effect", T.StringType()),
])


def load_effects(versions: DataFrame) -> DataFrame:
    """What each export did to each complaint in it: ``new``, ``changed`` or ``unchanged``.

    A complaint's version in an export is the set of its distinct rows there,
    compared by an order-free fingerprint with the version in the export
    before. The base export (no time) only serves as the earliest version.
    """
    once = versions.select("complaint_id", "exported_at", "version").distinct()
    prints = once.groupBy("complaint_id", "exported_at").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("version").cast("decimal(38,0)")).alias("_sum"))
    history = Window.partitionBy("complaint_id").orderBy(F.col("exported_at").asc_nulls_first())
    own = F.struct("row_count", "_sum")
    before = F.lag(own).over(history)
    effect = F.when(before.isNull(), "new").when(before == own, "unchanged").otherwise("changed")
    return prints.withColumn("effect", effect).where(F.col("exported_at").isNotNull()).select(*_LOAD_SCHEMA.fieldNames())


class LoggedStore(ComplaintStore):
    """Complaint records that also tell what every export added, changed or left as it was.

    After each batch the effects of all exports on the batch's complaints are
    worked out again, so late parts of an export correct what was logged for it
    and for later ones. A batch that stopped half way is finished by applying
    it again.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.effects = DeltaTable(spark, f"{root.rstrip('/')}/effects", _LOAD_SCHEMA)

    def apply(self, batch: DataFrame) -> None:
        super().apply(batch)
        ids = materialize(batch.select("complaint_id").where(F.col("complaint_id").isNotNull()).distinct())
        self.effects.replace(ids, load_effects(self.versions(ids)))

    def load_log(self) -> DataFrame:
        """One row per revision export: distinct rows, complaints, and how many were new, changed or unchanged."""
        effect = F.col("effect")
        return self.effects.read().groupBy("exported_at").agg(
            F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("complaint_count"),
            F.count_if(effect == "new").alias("new_count"), F.count_if(effect == "changed").alias("changed_count"),
            F.count_if(effect == "unchanged").alias("unchanged_count"))

    def compact(self) -> None:
        super().compact()
        self.effects.compact()


def as_raw_export(records: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stored records in the raw-table layout, for rebuilding staging and the fact."""
    return (records.drop("exported_at")
            .withColumn("sub_issue", F.lit(None).cast("string"))
            .withColumn("tags", F.lit(None).cast("string"))
            .withColumn("company_public_response", F.lit(None).cast("string"))
            .withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp")))


def export_candidates(export: DataFrame) -> DataFrame:
    """Status versions from export rows, valid from receipt."""
    return export.where(F.col("complaint_id").isNotNull()).select(
        "complaint_id", F.lit(0).alias("_source"), F.lit(None).cast("timestamp").alias("_at"),
        F.col("date_received").alias("valid_from"), *TRACKED)


def revision_candidates(revisions: DataFrame) -> DataFrame:
    """Status versions from revision rows, valid from their export time."""
    return revisions.where(F.col("complaint_id").isNotNull()).select(
        "complaint_id", F.lit(1).alias("_source"), F.col("exported_at").alias("_at"),
        F.col("exported_at").alias("valid_from"), *TRACKED)


def response_candidates(export: DataFrame, revisions: DataFrame) -> DataFrame:
    """Each id's candidate status versions: export rows, then revision rows."""
    return export_candidates(export).unionByName(revision_candidates(revisions))


# Versions that one task sorts. Tasks sized by their compressed bytes would hold more the better these compress.
VERSIONS_PER_TASK = 200_000


def _dealt_by_id(df: DataFrame, rows: int) -> DataFrame:
    """Partition ``df`` by complaint into as many tasks as ``rows`` versions need."""
    tasks = math.ceil(rows / VERSIONS_PER_TASK)
    return df.repartition(tasks, "complaint_id") if tasks > 1 else df


def _in_time() -> list[Column]:
    """Order of an id's candidates; the earliest receipt leads where export rows repeat."""
    return [F.col("_source"), F.col("_at"), F.col("valid_from").asc_nulls_last()]


def _with_clashes(candidates: DataFrame) -> DataFrame:
    """Add ``_clash``: the row disagrees with the one before it, from the same export."""
    point, state = F.struct("_source", "_at"), F.struct(*TRACKED)
    before = F.lag(F.struct(point.alias("point"), state.alias("state"))).over(
        Window.partitionBy("complaint_id").orderBy(*_in_time()))
    return candidates.withColumn("_clash", point.eqNullSafe(before["point"]) & ~state.eqNullSafe(before["state"]))


def conflicting_ids(candidates: DataFrame) -> DataFrame:
    """Ids whose export rows, or whose revision rows of one export, disagree."""
    return _with_clashes(candidates).where("_clash").select("complaint_id").distinct()


def response_history(export: DataFrame, revisions: DataFrame) -> DataFrame:
    """Dated status history: a new row whenever response, timeliness, forwarding or state change.

    Ids with conflicting versions are left out (see ``conflicting_ids``).
    """
    cands = response_candidates(export, revisions).distinct()
    return history_from_candidates(_dealt_by_id(cands, export.count() + revisions.count()))


def history_from_candidates(cands: DataFrame) -> DataFrame:
    """Walk each id's candidate versions in time order, keeping the changes.

    Conflicts and changes are found in one sorted pass, which needs no hash
    tables of all versions; repeated candidates change nothing.
    """
    clashes = F.max("_clash").over(Window.partitionBy("complaint_id"))
    clean = _with_clashes(cands).withColumn("_clashes", clashes).where(~F.col("_clashes")).drop("_clash", "_clashes")
    hist = changes_only(clean, "complaint_id", _in_time(), TRACKED)
    return hist.select(
        "complaint_id",
        F.col("company_response_to_consumer").alias("company_response"),
        "timely_response",
        F.col("date_sent_to_company").alias("sent_to_company_at"),
        "state", "valid_from", "valid_to", "is_current")


def response_transition_counts(history: DataFrame) -> DataFrame:
    """How statuses move between consecutive history rows of a complaint."""
    w = Window.partitionBy("complaint_id").orderBy("valid_from")
    steps = (history.withColumn("from_response", F.lag("company_response").over(w))
             .withColumn("_step", F.row_number().over(w) > 1)
             .where(F.col("_step"))
             .select("complaint_id", "from_response",
                     F.col("company_response").alias("to_response")))
    return steps.groupBy("from_response", "to_response").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("complaint_id").alias("complaints"))


def open_backlog(latest: DataFrame, as_of: dt.date) -> DataFrame:
    """Complaints still open after all revisions, per product, with their ages."""
    is_open = clean_text("company_response_to_consumer") == F.lit("In progress")
    per_id = latest.groupBy("complaint_id").agg(
        F.max(F.coalesce(is_open, F.lit(False))).alias("_open"),
        F.min(F.when(is_open, clean_text("product"))).alias("product"),
        F.min(utc_date("date_received")).alias("received"))
    opened = per_id.where(F.col("_open"))
    return opened.groupBy("product").agg(
        F.count(F.lit(1)).alias("open_count"),
        F.min("received").alias("oldest_received"),
        F.avg(F.datediff(F.lit(as_of), F.col("received")).cast("double")).alias("mean_age_days"))


_NAMES = T.StructType([T.StructField(c, T.StringType()) for c in ("company_name_raw", "company_name")])
_PAIRS = T.StructType([T.StructField(c, T.StringType()) for c in ("product", "sub_product")])


class FactRefresher:
    """Keeps a stored complaint fact equal to a full rebuild over the latest versions.

    Every fact row depends only on its own record and the lookup tables
    (company and product keys are digests of names), so a refresh builds just
    the rows of the ids in its batch and adds them in place of the earlier
    ones. Company spellings and product pairs met in refreshed rows are added to
    the stored dimensions, so new companies and products get their keys without
    a full rebuild. Replaying a refresh after a stop gives the same table.
    """

    def __init__(self, spark: SparkSession, root: str, lookups: dict[str, DataFrame],
                 cfg: BuildConfig = BuildConfig()):
        self.spark = spark
        self.lookups = lookups
        self.cfg = cfg
        root = root.rstrip("/")
        self.store = ComplaintStore(spark, f"{root}/complaints")
        self.fact = DeltaTable(spark, f"{root}/fct_complaints", FACT_SCHEMA)
        self.names = DeltaTable(spark, f"{root}/names", _NAMES, "company_name_raw")
        self.pairs = DeltaTable(spark, f"{root}/pairs", _PAIRS, "product")

    def _fact_of(self, records: DataFrame) -> DataFrame:
        w = Warehouse(self.spark, as_raw_export(records, self.cfg.loaded_at),
                      self.lookups["product_groups"], self.lookups["state_population"],
                      self.lookups["name_overrides"], self.cfg)
        self.names.append(w.canonical_names)
        self.pairs.append(w.dim_product)
        return w.fact

    def dim_company(self) -> DataFrame:
        """Every canonical company seen so far, keyed as in a full build."""
        return dimensions.dim_company(self.names.read().distinct())

    def dim_product(self) -> DataFrame:
        """Every product pair seen so far, keyed and grouped as in a full build."""
        return dimensions.dim_product(self.pairs.read().distinct(), self.lookups["product_groups"], None)

    def _replace(self, ids: DataFrame) -> None:
        keys = ids.select(F.col("complaint_id").cast("string").alias("complaint_id"))
        self.fact.replace(keys, self._fact_of(materialize(self.store.read(ids))))

    def initialize(self, export: DataFrame) -> None:
        """Load the base export, keeping what is stored already where it is newer."""
        self.store.initialize(export)
        self._replace(materialize(export.select("complaint_id").where(F.col("complaint_id").isNotNull()).distinct()))
        self.fact.compact()

    def refresh(self, revisions: DataFrame) -> None:
        """Apply revision rows and build the fact rows of the ids they name.

        A refresh that stopped half way is finished by running it again.
        """
        pending = materialize(revisions.where(F.col("complaint_id").isNotNull()))
        ids = materialize(pending.select("complaint_id").distinct())
        if not ids.isEmpty():
            self.store.apply(pending)
            self._replace(ids)

    def read(self) -> DataFrame:
        return self.fact.read()


_CANDIDATE_SCHEMA = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("_source", T.IntegerType()),
    T.StructField("_at", T.TimestampType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("company_response_to_consumer", T.StringType()),
    T.StructField("timely_response", T.StringType()),
    T.StructField("date_sent_to_company", T.TimestampType()),
    T.StructField("state", T.StringType()),
])

_HISTORY_SCHEMA = T.StructType([
    T.StructField("complaint_id", T.LongType()),
    T.StructField("company_response", T.StringType()),
    T.StructField("timely_response", T.StringType()),
    T.StructField("sent_to_company_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType()),
])


class HistoryStore:
    """A stored status history kept current from revision exports.

    A batch adds its candidate versions; the histories of its complaints are
    then written anew, with the previous current rows closed and new versions
    added. Late or out-of-order exports give the same history as a full
    rebuild, and applying a batch again changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.candidates = DeltaTable(spark, f"{root.rstrip('/')}/candidates", _CANDIDATE_SCHEMA)
        self.history = DeltaTable(spark, f"{root.rstrip('/')}/history", _HISTORY_SCHEMA)

    def _add(self, new: DataFrame) -> None:
        new = materialize(new.distinct())
        ids = new.select("complaint_id").distinct()
        self.candidates.append(new)
        known, named = self.candidates.read(), ids
        if new.count() > VERSIONS_PER_TASK:  # a smaller batch finds its versions without moving the others
            rows = known.count()
            known, named = _dealt_by_id(known, rows), _dealt_by_id(new.select("complaint_id"), rows)
        self.history.replace(ids, history_from_candidates(known.join(named, "complaint_id", "left_semi")))

    def initialize(self, export: DataFrame) -> None:
        self._add(export_candidates(export))
        self.history.compact()

    def apply(self, revisions: DataFrame) -> None:
        self._add(revision_candidates(revisions))

    def conflicts(self) -> DataFrame:
        """Ids left out of the history because their versions disagree."""
        known = self.candidates.read()
        return conflicting_ids(_dealt_by_id(known, known.count()))

    def read(self) -> DataFrame:
        return self.history.read()
