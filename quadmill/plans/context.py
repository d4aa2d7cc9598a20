"""Shared state of one migration run: the legacy tables, the configuration and
the code lists read from the code-list graph.

Every conversion job takes a ``Context`` and returns a ``JobOutput``: the
flat rows it converted (one per source entity, for review and tests), the
quads it writes and the values it could not convert.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadmill import config as V
from quadmill.operators import lookups as L
from quadmill.operators.mapping import QUAD_COLS, QUAD_SCHEMA, Triple, distinct, to_quads, union_all
from quadmill.operators.tables import STORED_QUAD_SCHEMA, PredicateTables, store_quads
from quadmill.session import materialize, run_folder
from quadmill.sources import codelists
from quadmill.sources.legacy import LegacyTables, tables

# What tells an entity's class and number.
IDENTITY = (V.RDF_TYPE, V.DCT + "identifier")

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType(), False),
        T.StructField("key", T.LongType(), True),
        T.StructField("field", T.StringType(), False),
        T.StructField("value", T.StringType(), True),
        T.StructField("reason", T.StringType(), False),
    ]
)


@dataclass
class JobOutput:
    """What a conversion yields.

    ``own`` holds statements that one source row alone makes, each once: they are
    stored as they come.  ``shared`` repeats a statement for every source row that
    supports it.  ``own_with`` makes the own statements again with a column that
    a table ``(key of the rows, column)`` gives to every row; it joins the rows,
    not their many statements.
    """

    name: str
    rows: DataFrame
    shared: DataFrame
    rejects: DataFrame | None = None
    sensitive: bool = False
    rows_per_file: int = 1000
    own: DataFrame | None = None
    own_with: Callable[[DataFrame], DataFrame] | None = None

    @property
    def statements(self) -> DataFrame:
        return self.shared if self.own is None else self.own.unionByName(self.shared)

    @property
    def quads(self) -> DataFrame:
        return graph_of([self])


def graph_of(jobs: list[JobOutput]) -> DataFrame:
    """The statements of several conversions, each once."""
    shared = distinct(union_all([job.shared for job in jobs]))
    return union_all([*[job.own for job in jobs if job.own is not None], shared])


@dataclass
class Context:
    spark: SparkSession
    t: LegacyTables
    cfg: V.MigrationConfig = field(default_factory=V.MigrationConfig)
    stored: dict = field(default_factory=dict, repr=False)
    predicates: frozenset[str] | None = None

    def only(self, *predicates: str) -> Context:
        """The same tables, from which conversions make just the statements with these predicates.

        Columns and lookups that no remaining statement needs drop out of the plan.
        """
        return replace(self, predicates=frozenset(predicates))

    def wants(self, predicate: str) -> bool:
        return self.predicates is None or predicate in self.predicates

    def statements(self, rows: DataFrame, triples: list[Triple], keep: Sequence[str] = ()) -> DataFrame:
        """The statements of the wanted predicates that ``triples`` make of every row, with the row's ``keep`` columns."""
        return to_quads(rows, self.cfg.graph, [t for t in triples if self.wants(t.p)], keep)

    @cached_property
    def public(self) -> DataFrame:
        return codelists.public_graph(self.spark, self.cfg)

    @cached_property
    def vat_codes(self) -> DataFrame:
        return L.codes_by_class(self.public, self.cfg.pricing + "VatRate")

    @cached_property
    def countries(self) -> DataFrame:
        return L.codes_by_class(self.public, V.SCHEMA + "Country")

    @cached_property
    def languages(self) -> DataFrame:
        return L.codes_by_class(self.public, V.SCHEMA + "Language")

    @cached_property
    def ways_of_entry(self) -> DataFrame:
        return L.codes_by_scheme(self.public, self.cfg.concept("scheme_way_of_entry"))

    @cached_property
    def honorific_labels(self) -> DataFrame:
        return L.labels_by_scheme(self.public, self.cfg.concept("scheme_honorific"))

    def resolve(self, df: DataFrame, key: Column, codes: DataFrame, out: str) -> DataFrame:
        # Code lists come from configuration, so their size is bounded by it.
        return L.resolve(df, key, codes.select("key", "iri"), out)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in a new folder of the shared work folder, cutting its lineage.

        A quad frame is stored partitioned by predicate, so a later rewrite
        that filters on its predicates reads only those partitions.
        """
        path = run_folder(self.spark, name)
        if df.columns == QUAD_COLS:
            store_quads(df, path)
            return self.spark.read.schema(STORED_QUAD_SCHEMA).parquet(path).select(*QUAD_COLS)
        return materialize(df, path)

    def tables(self, quads: DataFrame, name: str) -> PredicateTables:
        """Store a set of quads once, as the start of a chain of rewrites."""
        return PredicateTables(self.spark, {}).replaced(quads, run_folder(self.spark, name))

    def once(self, name: str, build) -> DataFrame:
        """A lookup that several conversions share: built and stored at its first use."""
        if name not in self.stored:
            self.stored[name] = self.stage(build(), name)
        return self.stored[name]

    def written(self, job: JobOutput) -> DataFrame:
        """Store the job's statements and rejects in the shared work folder; return its rows."""
        folder = run_folder(self.spark, job.name)
        store_quads(job.quads, f"{folder}/quads")
        if job.rejects is not None:
            job.rejects.write.mode("errorifexists").parquet(f"{folder}/rejects")
        return job.rows

    def empty_quads(self) -> DataFrame:
        return self.spark.createDataFrame([], QUAD_SCHEMA)

    def empty_rejects(self) -> DataFrame:
        return self.spark.createDataFrame([], REJECT_SCHEMA)


def context(spark: SparkSession, root: str, cfg: V.MigrationConfig | None = None) -> Context:
    return Context(spark, tables(spark, root), cfg or V.MigrationConfig())


def rejects(df: DataFrame, job: str, key: Column, field_name: str, value: Column, reason: str) -> DataFrame:
    return df.select(
        F.lit(job).alias("job"),
        key.cast("long").alias("key"),
        F.lit(field_name).alias("field"),
        value.cast("string").alias("value"),
        F.lit(reason).alias("reason"),
    )


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key: exact repeats collapse; differing repeats keep the lowest row.

    Runs as a hash aggregation with a map-side partial step, so a heavily
    repeated key is reduced before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return agg.select(key, *[F.col("_row." + c).alias(c) for c in others])
