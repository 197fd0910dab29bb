"""Finds and reports over the stored raw and refined collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita import schemas, sinks
from licita.functions.dates import day_prefix, is_calendar_day
from licita.functions.text import fold_name
from licita.operators import finds
from licita.operators.keys import bounded_broadcast, pick_per_key
from licita.operators.ranking import global_rank, ranked_between, top_ranked
from licita.operators.refine import refine_store
from licita.sources import read_municipalities, read_refined, read_requests, read_store, table_path

KEY = schemas.KEY
STATE = "unidadeOrgao.ufSigla"
# Municipalities of Brazil number a few thousand; a list is broadcast up to this bound.
MUNICIPALITY_BROADCAST_ROWS = 20_000
# Pages that end beyond this position are looked up in their own range instead of in all rows before them.
DEEP = 10_000


def store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored raw collection of a folder."""
    return read_store(spark, table_path(folder, "notice_store"))


def refined(spark: SparkSession, folder: str) -> DataFrame:
    """The refined collection of a folder."""
    return read_refined(spark, table_path(folder, "refined_notices"))


def _ids_and_keys(df: DataFrame) -> DataFrame:
    return df.select("_id", KEY)


# --- finds -------------------------------------------------------------------


def store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document with every field: a find with no filter and no limit."""
    return store(spark, folder)


def find_published_between(
    spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-12-31"
) -> DataFrame:
    """Documents whose publication day (first ten characters, a real date) is in [start, end]."""
    day = day_prefix(F.col("dataPublicacaoPncp"))
    return (
        store(spark, folder)
        .where(finds.text_prefix_range("dataPublicacaoPncp", start, end))
        .where(is_calendar_day(day) & day.between(start, end))
        .select("_id", KEY, day.alias("day"))
    )


def find_modality(spark: SparkSession, folder: str, modality: int = 6) -> DataFrame:
    """Documents with the given modality code."""
    return _ids_and_keys(store(spark, folder).where(finds.equals("modalidadeId", modality)))


def find_dispute_mode(spark: SparkSession, folder: str, mode: int = 1) -> DataFrame:
    """Documents with the given dispute-mode code."""
    return _ids_and_keys(store(spark, folder).where(finds.equals("modoDisputaId", mode)))


def find_state(spark: SparkSession, folder: str, state: str = "PE") -> DataFrame:
    """Documents whose unit's state code is exactly `state` (nested path)."""
    return _ids_and_keys(store(spark, folder).where(finds.equals(STATE, state)))


def find_municipality(spark: SparkSession, folder: str, state: str = "PE") -> DataFrame:
    """Documents of every municipality of a state, by exact municipality code.

    The municipality list is small and bounded, so its codes are broadcast
    after a size check; the store is scanned once with no shuffle.
    """
    codes = (
        read_municipalities(spark, table_path(folder, "municipalities"))
        .where(F.col("uf_sigla") == state)
        .select("codigo_ibge")
        .distinct()
    )
    docs = store(spark, folder).select("_id", F.col("unidadeOrgao.codigoIbge").alias("codigo_ibge"))
    return docs.join(bounded_broadcast(codes, MUNICIPALITY_BROADCAST_ROWS), "codigo_ibge").select(
        "codigo_ibge", "_id"
    )


def find_by_buyer(spark: SparkSession, folder: str, cnpj: str | None = None) -> DataFrame:
    """Documents of one buyer by exact tax id text; by default the buyer holding most documents."""
    docs = store(spark, folder)
    path = F.col("orgaoEntidade.cnpj")
    if cnpj is not None:
        return docs.where(finds.equals("orgaoEntidade.cnpj", cnpj)).select("_id", KEY)
    wanted = (
        docs.where(path.isNotNull())
        .groupBy(path.alias("wanted"))
        .count()
        .orderBy(F.desc("count"), F.asc("wanted"))
        .limit(1)
        .select("wanted")
    )
    return docs.join(F.broadcast(wanted), path == F.col("wanted")).select("_id", KEY)


def find_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose key is named by some change request; each document once."""
    keys = read_requests(spark, table_path(folder, "notice_requests")).select(F.col("pncp_id").alias(KEY))
    docs = _ids_and_keys(store(spark, folder))
    return docs.join(keys.where(F.col(KEY).isNotNull()), KEY, "left_semi").select("_id", KEY)


def find_value_range(spark: SparkSession, folder: str, low: float = 100_000, high: float = 1_000_000) -> DataFrame:
    """Documents with low <= estimated value < high."""
    return store(spark, folder).where(finds.in_range("valorTotalEstimado", low, high)).select(
        "_id", "valorTotalEstimado"
    )


def find_status_not(spark: SparkSession, folder: str, status: str = "Divulgada no PNCP") -> DataFrame:
    """Documents whose status is not exactly `status`; a missing status counts as different."""
    return store(spark, folder).where(finds.not_equals("situacaoCompraNome", status)).select(
        "_id", "situacaoCompraNome"
    )


def find_modality_not_in(spark: SparkSession, folder: str, modalities: tuple[int, ...] = (6, 8)) -> DataFrame:
    """Documents whose modality is none of `modalities`; a missing code counts as outside."""
    return store(spark, folder).where(finds.not_in("modalidadeId", modalities)).select("_id", "modalidadeId")


def find_missing_link(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without a link to the originating system (an empty string is a link)."""
    return _ids_and_keys(store(spark, folder).where(finds.is_missing("linkSistemaOrigem")))


def find_description_pattern(
    spark: SparkSession, folder: str, pattern: str = r"^\s*Aquisição de"
) -> DataFrame:
    """Documents whose purchase description matches a pattern (case and code points count)."""
    return store(spark, folder).where(finds.matches("objetoCompra", pattern)).select("_id", "objetoCompra")


def find_any_of(
    spark: SparkSession, folder: str, states: tuple[str, ...] = ("PE", "BA"), above: float = 1_000_000
) -> DataFrame:
    """Documents of one of `states`, or with an estimated value above `above`."""
    cond = finds.any_of(F.col(STATE).isin(*states), F.col("valorTotalEstimado") > above)
    return store(spark, folder).where(cond).select("_id", F.col(STATE).alias("uf"), "valorTotalEstimado")


def find_limit(spark: SparkSession, folder: str, state: str = "PE", limit: int = 100) -> DataFrame:
    """The first `limit` documents of a state in insertion (_id) order, with their rank.

    A limit of 0 returns every match, ranked without a single global task.
    """
    if limit < 0:
        raise ValueError("limit must be >= 0")
    hits = store(spark, folder).where(finds.equals(STATE, state)).select("_id")
    order = [F.col("_id")]
    ranked = global_rank(hits, order) if limit == 0 else top_ranked(hits, order, limit)
    return ranked.select("_id", "rank")


def page_slice(
    spark: SparkSession, folder: str, state: str = "PE", modality: int = 6, page: int = 3, size: int = 50
) -> DataFrame:
    """Page `page` (from 1) of `size` documents of a state and modality, by publication time and key."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be >= 1")
    hits = store(spark, folder).where(finds.equals(STATE, state) & finds.equals("modalidadeId", modality))
    order = [F.col("dataPublicacaoPncp").asc_nulls_last(), F.col(KEY), F.col("_id")]
    hits, first, last = hits.select("_id", "dataPublicacaoPncp", KEY), (page - 1) * size + 1, page * size
    if last > DEEP:
        return ranked_between(hits, order, first, last).select("_id", "rank")
    return top_ranked(hits, order, last).where(F.col("rank") >= first).select("_id", "rank")


# --- store maintenance and reports ------------------------------------------------

_VERSION_COLUMNS = [c for c in schemas.STORE_COLUMNS if c not in ("_id", "inserted_at")]


def _version(df: DataFrame, columns: list[str]) -> Column:
    """128 bits that tell versions apart, so that they are compared without moving whole documents."""
    numbers = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    # Adding 0 turns -0.0 into 0.0, which is equal to it.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if c in numbers else F.col(c) for c in columns]
    return F.unhex(F.md5(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).cast("binary")))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by two or more documents: copies, first (smallest) _id and distinct versions."""
    docs = store(spark, folder)
    return (
        docs.groupBy(F.col(KEY).alias("key"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("_id").alias("first_id"),
            F.countDistinct(_version(docs, _VERSION_COLUMNS)).alias("versions"),
        )
        .where(F.col("copies") >= 2)
    )


def store_dedupe(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One document per key, the first inserted (smallest _id); idempotent.

    The deduplicated collection is written as a new version to `output`, or else
    to a new folder in the shared work folder.
    """
    docs = store(spark, folder)
    first = pick_per_key(docs, KEY, ["_id"], latest=False).select(*schemas.STORE_COLUMNS)
    target = output or sinks.fresh_folder(spark, "unique")
    return sinks.write_version(first, target, inputs=(table_path(folder, "notice_store"),), sort_by=KEY)


def store_refine(spark: SparkSession, folder: str) -> DataFrame:
    """The refined layer rebuilt from the stored raw collection, one row per document."""
    return refine_store(store(spark, folder))


def layer_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys present in only one of the raw and refined collections."""
    raw = store(spark, folder).select(F.col(KEY).alias("key"), F.lit(1).alias("raw"), F.lit(0).alias("ref"))
    ref = refined(spark, folder).where(F.col("id").isNotNull()).select(
        F.col("id").alias("key"), F.lit(0).alias("raw"), F.lit(1).alias("ref")
    )
    both = raw.unionByName(ref).groupBy("key").agg(F.max("raw").alias("raw"), F.max("ref").alias("ref"))
    return both.where(F.col("raw") + F.col("ref") == 1).select(
        "key", F.when(F.col("raw") == 1, "raw_only").otherwise("refined_only").alias("side")
    )


def approx_distinct_keys_by_state(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per state: exact document count and a HyperLogLog++ estimate of distinct keys."""
    return (
        store(spark, folder)
        .groupBy(F.col(STATE).alias("uf"))
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.approx_count_distinct(KEY, rsd).cast("double").alias("distinct_keys"),
        )
    )


def municipality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose municipality code is unknown, or whose state or name disagrees with it.

    Names compare after Unicode NFC, trimming and case folding; that step runs
    in Python, so it is applied only to rows whose exact comparison failed.
    """
    docs = store(spark, folder).where(F.col("unidadeOrgao.codigoIbge").isNotNull()).select(
        "_id",
        F.col("unidadeOrgao.codigoIbge").alias("codigoIbge"),
        F.col(STATE).alias("ufSigla"),
        F.col("unidadeOrgao.municipioNome").alias("municipioNome"),
    )
    towns = read_municipalities(spark, table_path(folder, "municipalities")).select(
        F.col("codigo_ibge").alias("codigoIbge"), "uf_sigla", "municipio_nome", F.lit(True).alias("known")
    )
    joined = docs.join(bounded_broadcast(towns, MUNICIPALITY_BROADCAST_ROWS), "codigoIbge", "left")
    unknown = joined.where(F.col("known").isNull()).select("_id", "codigoIbge", F.lit("unknown_code").alias("problem"))
    known = joined.where(F.col("known"))
    state = known.where(~F.coalesce(F.col("ufSigla") == F.col("uf_sigla"), F.lit(False))).select(
        "_id", "codigoIbge", F.lit("state_mismatch").alias("problem")
    )
    unequal = known.where(~F.coalesce(F.col("municipioNome") == F.col("municipio_nome"), F.lit(False)))
    name = unequal.where(
        ~F.coalesce(fold_name(F.col("municipioNome")) == fold_name(F.col("municipio_nome")), F.lit(False))
    ).select("_id", "codigoIbge", F.lit("name_mismatch").alias("problem"))
    return unknown.unionByName(state).unionByName(name)


def refined_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per refined id: the row with the greatest _id."""
    rows = refined(spark, folder).where(F.col("id").isNotNull())
    return pick_per_key(rows, "id", ["_id"], latest=True).select(*[f.name for f in schemas.REFINED.fields])


def state_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and publication month of the current refined rows: notices and their estimated total.

    A publication day that is no real date counts under a null month.
    """
    day = F.col("data_publicacao")
    month = F.when(is_calendar_day(day), F.substring(day, 1, 7))
    return (
        refined_snapshot(spark, folder)
        .groupBy("uf", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("notices"), F.sum("valor").alias("estimated_total"))
    )


def refined_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Refined ids held by two or more rows: copies and distinct versions of the ten fields."""
    rows = refined(spark, folder).where(F.col("id").isNotNull())
    return (
        rows.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(_version(rows, list(schemas.REFINED_FIELDS))).alias("versions"),
        )
        .where(F.col("copies") >= 2)
    )


def refined_find_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Refined rows whose id is named by some change request; each row once."""
    keys = read_requests(spark, table_path(folder, "notice_requests")).select(F.col("pncp_id").alias("id"))
    rows = refined(spark, folder).select("_id", "id")
    return rows.join(keys.where(F.col("id").isNotNull()), "id", "left_semi").select("_id", "id")


def buyer_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer (tax id) and state: notices, estimated and homologated value totals.

    Counts the current document of each key (the first inserted), so reloads
    do not inflate totals; documents without a buyer tax id form one group per
    state. A few buyers hold a large share of the notices, and the aggregate
    combines partially in every task before the shuffle, so they stay cheap.
    """
    columns = ["_id", KEY, "orgaoEntidade", "unidadeOrgao", "valorTotalEstimado", "valorTotalHomologado"]
    first = pick_per_key(store(spark, folder).select(*columns), KEY, ["_id"], latest=False)
    return first.groupBy(F.col("orgaoEntidade.cnpj").alias("cnpj"), F.col(STATE).alias("uf")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.count("valorTotalEstimado").alias("with_estimate"),
        F.sum("valorTotalEstimado").alias("estimated_total"),
        F.sum("valorTotalHomologado").alias("homologated_total"),
    )
