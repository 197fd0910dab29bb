"""Jobs over landed notice search pages: loads, quarantine and page reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licita import schemas, sinks
from licita.functions.dates import day_prefix, is_calendar_day, yyyymmdd_to_iso
from licita.functions.json import as_double, as_text, at, json_kind
from licita.operators import pages as P
from licita.operators.ids import record_id
from licita.operators.keys import pick_per_key
from licita.operators.ranking import keyed_running_sum, top_ranked
from licita.operators.refine import refine_records, refined_columns_from_doc
from licita.sources import read_notice_pages, read_refined, table_path

RAW_COLUMNS = ["_id", "page_id", "pos", "fetched_at", "key", "doc"]
LATEST_ORDER = ("fetched_at", "page_id", "pos")


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_notice_pages(spark, table_path(folder, "notice_pages"))


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Object records of usable pages, with page columns, pos, doc (VARIANT) and key."""
    return P.valid_records(_pages(spark, folder))


def raw_rows(records: DataFrame, batch: int = 0) -> DataFrame:
    """Raw collection rows from valid records: id, origin, key and the whole record as JSON."""
    return records.select(
        record_id(F.col("page_id"), F.col("pos"), batch=batch).alias("_id"),
        "page_id",
        "pos",
        "fetched_at",
        "key",
        F.to_json("doc").alias("doc"),
    )


# --- loads -----------------------------------------------------------------


def raw_load(
    spark: SparkSession, folder: str, collection: str | None = None, rejects: str | None = None, batch: int = 0
) -> DataFrame:
    """Load every valid record of the landed pages, whole, into the raw collection.

    Repeated landings of one page id count once. Each record keeps its unknown
    fields as JSON text and gets a deterministic unique id. Rows are appended to
    `collection`, unusable pages and elements to the quarantine folder `rejects`; without these
    names, to new folders in the shared work folder. Loading the same pages once more
    into one collection needs another `batch` number, for new ids.
    """
    pages = _pages(spark, folder)
    sinks.append(P.page_rejects(pages), rejects, "rejects")
    return sinks.append(raw_rows(P.valid_records(pages), batch), collection, "raw")


def refined_load(
    spark: SparkSession, folder: str, collection: str | None = None, rejects: str | None = None, batch: int = 0
) -> DataFrame:
    """Flatten every valid record to the ten refined fields; one row per record, repeats kept.

    Rows are appended to the refined collection with new unique ids and rejected
    pages quarantined, in the folders and with the batch number that `raw_load` describes.
    """
    pages = _pages(spark, folder)
    sinks.append(P.page_rejects(pages), rejects, "rejects")
    new_id = record_id(F.col("page_id"), F.col("pos"), "g", batch).alias("_id")
    rows = refine_records(P.valid_records(pages), keep=("page_id", "pos", new_id))
    if collection is None:
        return sinks.append(rows, name="refined").drop("_id")
    sinks.append(rows.drop("page_id", "pos"), collection)
    return rows.drop("_id")


def append_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The id a raw load gives each record, one per record: page_id, pos, _id."""
    return raw_rows(valid_records(spark, folder)).select("page_id", "pos", "_id")


def main_run(
    spark: SparkSession,
    folder: str,
    start: str = "2025-01-01",
    end: str = "2025-12-31",
    modality: int = 6,
    state: str = "PE",
    page_size: int = 50,
    collection: str | None = None,
    batch: int = 0,
) -> DataFrame:
    """First page of refined notices published in [start, end] with a modality and state.

    Keys keep their latest landed copy (greatest fetched_at, page_id, pos); the
    filters then apply to that copy. Rows are ordered by publication time text
    and key, numbered from 1, and appended to the refined collection (a new one
    in the shared work folder without `collection`).
    """
    recs = valid_records(spark, folder).where(F.col("key").isNotNull())
    doc = F.col("doc")
    slim = recs.select(
        "key",
        "fetched_at",
        "page_id",
        "pos",
        as_text(at(doc, "dataPublicacaoPncp")).alias("published"),
        as_double(at(doc, "modalidadeId")).alias("modality"),
        as_text(at(doc, "unidadeOrgao", "ufSigla")).alias("state"),
        F.struct(*refined_columns_from_doc(doc)).alias("refined"),
    )
    latest = pick_per_key(slim, "key", LATEST_ORDER)
    day = day_prefix(F.col("published"))
    hits = latest.where(
        is_calendar_day(day) & day.between(start, end) & (F.col("modality") == modality) & (F.col("state") == state)
    )
    # At most one page of rows: computed once, then appended and returned.
    page = sinks.materialize(top_ranked(hits, [F.col("published"), F.col("key")], page_size))
    new_id = record_id(F.col("page_id"), F.col("pos"), "m", batch).alias("_id")
    sinks.append(page.select(new_id, "refined.*"), collection, "refined")
    return page.select("rank", "refined.*")


# --- page reports ------------------------------------------------------------


def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct page: http_status, outcome, valid records and rejected elements."""
    return P.page_report(_pages(spark, folder)).select(
        "page_id", "http_status", "outcome", "records", "rejected_elements"
    )


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list: rejected pages (pos NULL) and non-object elements with their reason."""
    return P.page_rejects(_pages(spark, folder))


def load_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages, records and rejected elements per page outcome."""
    return (
        page_scan(spark, folder)
        .groupBy("outcome")
        .agg(
            F.countDistinct("page_id").alias("pages"),
            F.sum("records").cast("long").alias("records"),
            F.sum("rejected_elements").cast("long").alias("rejected_elements"),
        )
    )


def page_size_check(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded pages holding more elements than the page size they asked for."""
    pages = _pages(spark, folder)
    rep = P.page_report(pages.select("page_id", "http_status", "tamanho_pagina", "body"))
    return rep.where((F.col("outcome") == P.LOADED) & (F.col("elements") > F.col("tamanho_pagina"))).select(
        "page_id", "tamanho_pagina", F.col("elements").cast("int").alias("elements")
    )


# --- record reports ----------------------------------------------------------


def invalid_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose estimated value is present, not null and not a JSON number."""
    recs = valid_records(spark, folder)
    v = at(F.col("doc"), "valorTotalEstimado")
    kind = json_kind(v)
    return recs.where(kind.isNotNull() & ~kind.isin("null", "number")).select(
        "page_id",
        "pos",
        "key",
        F.when(kind == "string", as_text(v)).otherwise(F.to_json(v)).alias("raw_value"),
    )


def date_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose publication time cannot give a publication day, with the problem."""
    recs = valid_records(spark, folder)
    v = at(F.col("doc"), "dataPublicacaoPncp")
    kind = json_kind(v)
    problem = (
        F.when(v.isNull(), "absent")
        .when(kind == "null", "null")
        .when(kind != "string", "not_text")
        .when(~is_calendar_day(day_prefix(as_text(v))), "not_date")
    )
    return recs.select("page_id", "pos", "key", problem.alias("problem")).where(F.col("problem").isNotNull())


def raw_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of the records: how many carry each, how many non-null, and JSON types."""
    recs = valid_records(spark, folder)
    fields = recs.select(F.explode(F.try_variant_get("doc", "$", "map<string,variant>")).alias("field", "value"))
    kind = json_kind(F.col("value"))
    return fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(kind != "null", 1)).alias("non_null"),
        F.array_sort(F.collect_set(F.when(kind != "null", kind))).alias("types"),
    )


def raw_presence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose buyer or unit object is absent, JSON null or another type."""
    recs = valid_records(spark, folder)
    parts = []
    for field in ("orgaoEntidade", "unidadeOrgao"):
        v = at(F.col("doc"), field)
        kind = json_kind(v)
        state = F.when(v.isNull(), "absent").when(kind == "null", "null").when(kind != "object", "not_object")
        parts.append(F.struct(F.lit(field).alias("field"), state.alias("state")))
    return (
        recs.select("page_id", "pos", F.explode(F.array(*parts)).alias("p"))
        .select("page_id", "pos", "p.field", "p.state")
        .where(F.col("state").isNotNull())
    )


def find_raw_by_path(spark: SparkSession, folder: str, cnpj: str | None = None) -> DataFrame:
    """Records whose buyer tax id is exactly the given JSON string.

    Without `cnpj`, the tax id held by most records (ties: the smallest) is used;
    it is found by an aggregate and joined, never collected.
    """
    recs = valid_records(spark, folder).select(
        "page_id", "pos", "key", as_text(at(F.col("doc"), "orgaoEntidade", "cnpj")).alias("cnpj")
    )
    if cnpj is None:
        # Both the vote and the match read the records; parse the pages once.
        recs = sinks.materialize(recs)
        top = (
            recs.where(F.col("cnpj").isNotNull())
            .groupBy("cnpj")
            .count()
            .orderBy(F.desc("count"), F.asc("cnpj"))
            .limit(1)
            .select(F.col("cnpj").alias("wanted"))
        )
    else:
        top = spark.range(1).select(F.lit(cnpj).alias("wanted"))
    return recs.join(F.broadcast(top), F.col("cnpj") == F.col("wanted")).select("page_id", "pos", "key")


def latest_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per string key: the latest valid copy (fetched_at, page_id, pos) and its doc, with copies."""
    recs = valid_records(spark, folder).where(F.col("key").isNotNull())
    return pick_per_key(recs.select("key", "fetched_at", "page_id", "pos", "doc"), "key", LATEST_ORDER, count_as="copies")


def latest_page_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per notice key: where its latest landed copy is and how many copies were landed."""
    recs = valid_records(spark, folder).where(F.col("key").isNotNull())
    latest = pick_per_key(recs.select("key", "fetched_at", "page_id", "pos"), "key", LATEST_ORDER, count_as="copies")
    return latest.select("key", "page_id", "pos", "fetched_at", "copies")


def status_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Refined rows whose status differs from the latest landed copy's status (nulls compared as values)."""
    recs = valid_records(spark, folder).where(F.col("key").isNotNull())
    slim = recs.select(
        "key", "fetched_at", "page_id", "pos", as_text(at(F.col("doc"), "situacaoCompraNome")).alias("latest_status")
    )
    latest = pick_per_key(slim, "key", LATEST_ORDER).select("key", "latest_status")
    refined = read_refined(spark, table_path(folder, "refined_notices")).select("_id", "id", "status")
    joined = refined.join(latest, refined["id"] == latest["key"])
    return joined.where(~F.col("status").eqNullSafe(F.col("latest_status"))).select(
        "_id", "id", "status", "latest_status"
    )


# --- searches ----------------------------------------------------------------


def request_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Records that fail a filter of the request that fetched them, one row per failed check."""
    recs = valid_records(spark, folder)
    doc = F.col("doc")
    day = day_prefix(as_text(at(doc, "dataPublicacaoPncp")))
    checks = [
        ("modality", F.lit(True), as_double(at(doc, "modalidadeId")) == F.col("codigo_modalidade")),
        (
            "date",
            F.lit(True),
            is_calendar_day(day)
            & day.between(yyyymmdd_to_iso(F.col("data_inicial")), yyyymmdd_to_iso(F.col("data_final"))),
        ),
        ("uf", F.col("uf").isNotNull(), as_text(at(doc, "unidadeOrgao", "ufSigla")) == F.col("uf")),
        (
            "municipality",
            F.col("codigo_municipio_ibge").isNotNull(),
            as_text(at(doc, "unidadeOrgao", "codigoIbge")) == F.col("codigo_municipio_ibge"),
        ),
        (
            "dispute_mode",
            F.col("codigo_modo_disputa").isNotNull(),
            as_double(at(doc, "modoDisputaId")) == F.col("codigo_modo_disputa"),
        ),
    ]
    failed = F.array(
        *[F.when(sent & ~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, sent, ok in checks]
    )
    return (
        recs.select("page_id", "pos", F.explode(F.filter(failed, lambda c: c.isNotNull())).alias("check"))
    )


def page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of each landed search: fetched pages, last page with data, gaps, closed or not.

    Written without gathering a search's page numbers into one row: counts and
    the last page are aggregates, and missing numbers come from an anti join of
    1..last_page against the fetched numbers, so only the gaps (the output)
    are collected per search.
    """
    pages = _pages(spark, folder)
    search = schemas.SEARCH_COLUMNS
    # One narrow row per page, read by several branches below: computed once.
    rep = sinks.materialize(
        P.page_report(pages.select(*search, "pagina", "page_id", "http_status", "body")).select(
            *search, "pagina", "outcome", "records"
        )
    )
    fetched = (
        rep.where(F.col("outcome").isin(P.LOADED, P.EMPTY)).select(*search, "pagina").distinct()
    )
    per_search = rep.groupBy(*search).agg(
        F.coalesce(
            F.max(F.when((F.col("outcome") == P.LOADED) & (F.col("records") > 0), F.col("pagina"))), F.lit(0)
        ).alias("last_page")
    )
    counts = fetched.groupBy(*search).agg(F.count(F.lit(1)).alias("fetched_pages"))
    expected = per_search.where(F.col("last_page") >= 1).select(
        *search, F.explode(F.sequence(F.lit(1), F.col("last_page"))).alias("pagina")
    )
    missing = (
        _anti_null_safe(expected, fetched, [*search, "pagina"])
        .groupBy(*search)
        .agg(F.array_sort(F.collect_list("pagina")).alias("missing_pages"))
    )
    closing = _semi_null_safe(
        per_search.select(*search, (F.col("last_page") + 1).alias("pagina")), fetched, [*search, "pagina"]
    ).select(*search, F.lit(True).alias("closed"))
    out = _left_null_safe(per_search, counts, search)
    out = _left_null_safe(out, missing, search)
    out = _left_null_safe(out, closing, search)
    gaps = F.coalesce(F.col("missing_pages"), F.array().cast("array<int>"))
    return out.select(
        *search,
        F.coalesce(F.col("fetched_pages"), F.lit(0)).cast("int").alias("fetched_pages"),
        F.col("last_page").cast("int").alias("last_page"),
        gaps.alias("missing_pages"),
        ((F.size(gaps) == 0) & F.coalesce(F.col("closed"), F.lit(False))).alias("complete"),
    )


def _anti_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of `left` with no row of `right` equal on `cols`, NULLs equal to each other."""
    r = right.select(*[F.col(c).alias("_r_" + c) for c in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r["_r_" + c])
    return left.join(r, cond, "left_anti")


def _semi_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias("_r_" + c) for c in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r["_r_" + c])
    return left.join(r, cond, "left_semi")


def _left_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    extra = [c for c in right.columns if c not in cols]
    r = right.select(*[F.col(c).alias("_r_" + c) for c in cols], *extra)
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r["_r_" + c])
    return left.join(r, cond, "left").select(*left.columns, *extra)


def page_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Records reached by walking each search from page 1 up to the first missing or empty page."""
    pages = _pages(spark, folder)
    rep = P.page_report(pages.select(*schemas.SEARCH_COLUMNS, "pagina", "page_id", "fetched_at", "http_status", "body"))
    fetched = rep.where(F.col("outcome").isin(P.LOADED, P.EMPTY))
    taken = pick_per_key(
        fetched.select(*schemas.SEARCH_COLUMNS, "pagina", "fetched_at", "page_id", "records"),
        [*schemas.SEARCH_COLUMNS, "pagina"],
        ("fetched_at", "page_id"),
    )
    # One row per fetched page number: computed once, since the running sum
    # below reads its input more than once and each read would parse the pages.
    good = sinks.materialize(taken.where(F.col("records") > 0).where(F.col("pagina") >= 1))
    # Good page numbers p1 < p2 < ... are reachable while pk == k; k is counted
    # with a skew-safe running sum, so one very long search spreads over tasks.
    numbered = keyed_running_sum(good, schemas.SEARCH_COLUMNS, [F.col("pagina")], F.lit(1), "k")
    reached = numbered.where(F.col("k") == F.col("pagina"))
    recs = P.valid_records(pages).select("page_id", "pos", "key")
    return recs.join(reached.select("page_id", F.col("pagina").alias("step")), "page_id").select(
        "page_id", "pos", "key", F.col("step").cast("int").alias("step")
    )
