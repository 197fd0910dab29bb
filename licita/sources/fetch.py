"""Fetch search responses on executors and land them with their request and status.

A table of requests is spread over a bounded number of partitions (which caps
the request rate); each partition opens one HTTP session and fetches its rows
in order with `mapInPandas`. Responses are landed whole, errors included, so
classification and loading run later as ordinary DataFrame jobs and task
retries only repeat the fetch, never the load.

`fetcher(params, row)` returns (http_status, body). The default makes HTTP GET
requests; tests and replays pass their own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import json
import time
import urllib.parse
import uuid
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from licita import schemas
from licita.operators.pages import EMPTY, HTTP_ERROR, MALFORMED, classify_pages

# Public endpoints of the two searches and their timeouts in seconds.
NOTICE_SEARCH_URL = "https://pncp.gov.br/api/consulta/v1/contratacoes/publicacao"
UNIVERSITY_SEARCH_URL = "http://universities.hipolabs.com/search"
NOTICE_TIMEOUT = 30
UNIVERSITY_TIMEOUT = 30
# Status landed for a request that got no response.
NO_RESPONSE = 599

# Request column and the wire parameter it is sent as; optional ones are sent only when not null.
NOTICE_PARAMS = [
    ("data_inicial", "dataInicial", True),
    ("data_final", "dataFinal", True),
    ("codigo_modalidade", "codigoModalidadeContratacao", True),
    ("pagina", "pagina", True),
    ("tamanho_pagina", "tamanhoPagina", True),
    ("codigo_modo_disputa", "codigoModoDisputa", False),
    ("uf", "uf", False),
    ("codigo_municipio_ibge", "codigoMunicipioIbge", False),
]

Fetcher = Callable[[dict, dict], tuple[int, str]]


class HttpFetcher:
    """GET requests to one service over a connection that stays open between requests.

    Each task works with its own copy, and so with its own connection. Error
    responses are returned like any other. A request that gets no response at
    all, after one more try on a new connection, has status NO_RESPONSE and the reason as body.
    """

    def __init__(self, url: str, timeout: int):
        self.url, self.timeout = urllib.parse.urlsplit(url), timeout
        self.connection: http.client.HTTPConnection | None = None

    def __call__(self, params: dict, row: dict) -> tuple[int, str]:
        target = f"{self.url.path}?{urllib.parse.urlencode(params)}"
        reason = ""
        for _ in range(2):
            try:
                if self.connection is None:
                    secure = self.url.scheme == "https"
                    kind = http.client.HTTPSConnection if secure else http.client.HTTPConnection
                    self.connection = kind(self.url.netloc, timeout=self.timeout)
                self.connection.request("GET", target)
                response = self.connection.getresponse()
                return response.status, response.read().decode("utf-8", errors="replace")
            except (OSError, http.client.HTTPException) as error:
                reason = repr(error)
                if self.connection is not None:
                    self.connection.close()
                self.connection = None
        return NO_RESPONSE, reason


def notice_params(row: dict) -> dict:
    """Wire parameters of one notice request row."""
    params = {}
    for column, wire, always in NOTICE_PARAMS:
        value = row.get(column)
        if value is None or (isinstance(value, float) and pd.isna(value)):
            if always:
                raise ValueError(f"request without {column}")
            continue
        params[wire] = int(value) if isinstance(value, float) and value.is_integer() else value
    return params


def _landed(schema: T.StructType) -> T.StructType:
    return T.StructType(
        schema.fields
        + [
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    )


def _fetch_partitions(param_builder, fetcher: Fetcher, id_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for row in batch.to_dict("records"):
                status, body = fetcher(param_builder(row), row)
                statuses.append(int(status))
                bodies.append(body)
                times.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)))
            yield batch.assign(fetched_at=times, http_status=statuses, body=bodies)

    return run


def fetch_notice_pages(
    requests: DataFrame, fetcher: Fetcher | None = None, partitions: int | None = None
) -> DataFrame:
    """Fetch one response per request row and return rows shaped like the landed page table.

    `requests` holds the request columns of the landed page table plus a
    unique `page_id`. `partitions` bounds how many fetches run at once.
    """
    fetcher = fetcher or HttpFetcher(NOTICE_SEARCH_URL, NOTICE_TIMEOUT)
    cols = [f.name for f in schemas.NOTICE_PAGES.fields if f.name not in ("fetched_at", "http_status", "body")]
    extra = [c for c in requests.columns if c not in cols]
    reqs = requests.select(*cols, *extra)
    if partitions:
        reqs = reqs.repartition(partitions)
    out_schema = _landed(reqs.schema)
    fetched = reqs.mapInPandas(_fetch_partitions(notice_params, fetcher, "page_id"), out_schema)
    return fetched.select(*[f.name for f in schemas.NOTICE_PAGES.fields])


def page_state(status: int, body: str | None) -> str:
    """What a response says about its search: "full", "empty" (the search has ended) or "failed"."""
    if not 200 <= status < 300:
        return "failed"
    if body is None or not body.strip():
        return "empty"
    try:
        found = json.loads(body)
    except (ValueError, RecursionError):
        return "failed"
    if isinstance(found, dict):
        found = found.get("data", [found])
    return "full" if found else "empty"


def _page_id(run: str, row: dict) -> int:
    """Id of one response: its run, search and page decide, so a repeated task gives the same."""
    key = json.dumps([run, *(None if pd.isna(row[c]) else str(row[c]) for c in [*schemas.SEARCH_COLUMNS, "pagina"])])
    return int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest(), "big", signed=True)


def _first_pages(searches: DataFrame, landed: DataFrame) -> DataFrame:
    """The searches that `landed` doesn't hold whole, with the page `_first` to go on from: the first that failed or is missing."""
    columns = schemas.SEARCH_COLUMNS
    pages = classify_pages(landed.select(*columns, "pagina", "http_status", "body"))
    # A page that failed once and was answered later is no gap.
    answered = pages.where(~F.col("outcome").isin(HTTP_ERROR, MALFORMED)).groupBy(*columns, "pagina")
    answered = answered.agg(F.bool_or(F.col("outcome") == EMPTY).alias("empty"))

    # The page after an answered one, and page 1, are where a search may have to go on.
    following = answered.select(*columns, (F.col("pagina") + 1).alias("_next"))
    starts = searches.select(*columns, F.lit(1).alias("_next")).unionByName(following)
    held = answered.select(*[F.col(c).alias(f"_{c}") for c in [*columns, "pagina"]])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    gaps = starts.join(held, [*same, F.col("_next") == F.col("_pagina")], "left_anti").groupBy(*columns).agg(F.min("_next").alias("_first"))
    ends = answered.where("empty").groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(F.min("pagina").alias("_end"))
    unfinished = gaps.join(ends, same, "left").where("_end is null or _first <= _end")
    asked = unfinished.select(*[F.col(c).alias(f"_{c}") for c in columns], F.col("_first").cast("int"))
    return searches.join(asked, same).select(*columns, "_first")


def _walk_partitions(fetcher: Fetcher, run: str, tries: int, failures: int, wait: float):
    def walk(row: dict) -> Iterator[dict]:
        failed = 0
        for page in count(int(row["_first"])):
            asked = row | {"pagina": page}
            for turn in range(tries):
                if turn:
                    time.sleep(wait * 2 ** (turn - 1 + failed))
                status, body = fetcher(notice_params(asked), asked)
                state = page_state(status, body)
                if state != "failed":
                    break
            yield asked | {
                "page_id": _page_id(run, asked),
                "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                "http_status": int(status),
                "body": body,
            }
            failed = failed + 1 if state == "failed" else 0
            if state == "empty" or failed == failures:
                return

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.name for f in schemas.NOTICE_PAGES.fields]
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).to_dict("records"):
                for response in walk(row):
                    # One page at a time: a long search is never held in memory.
                    yield pd.DataFrame([response], columns=columns).astype({"codigo_modo_disputa": "Int32"})

    return work


def fetch_searches(
    searches: DataFrame,
    fetcher: Fetcher | None = None,
    partitions: int | None = None,
    run: str | None = None,
    tries: int = 3,
    failures: int = 3,
    wait: float = 1,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Walk each notice search from page 1 to its first empty page and return all responses.

    The service reports no reliable page count, so only an empty page ends a
    search. A page that fails is asked for up to `tries` times, then returned as it
    is, and the walk goes on; it gives up after `failures` such pages in a row. The second try comes
    after `wait` seconds; each further try, and each failed page before, doubles the time. With the responses `landed` by
    earlier runs, only unfinished searches are walked, each from its first failed page on. `run` names
    this fetch (by default a new name): another run gives its responses other
    page ids. `partitions` bounds how many searches are walked at once. Land the
    result before using it, since each computation of it fetches again.
    """
    fetcher = fetcher or HttpFetcher(NOTICE_SEARCH_URL, NOTICE_TIMEOUT)
    wanted = searches.select(*schemas.SEARCH_COLUMNS).distinct()
    wanted = wanted.withColumn("_first", F.lit(1)) if landed is None else _first_pages(wanted, landed)
    if partitions:
        wanted = wanted.repartition(partitions)
    return wanted.mapInPandas(_walk_partitions(fetcher, run or uuid.uuid4().hex, tries, failures, wait), schemas.NOTICE_PAGES)


def fetch_universities(
    countries: DataFrame, fetcher: Fetcher | None = None, partitions: int | None = None
) -> DataFrame:
    """Fetch the university search for each `country_query` row (with a unique `fetch_id`)."""
    fetcher = fetcher or HttpFetcher(UNIVERSITY_SEARCH_URL, UNIVERSITY_TIMEOUT)
    extra = [c for c in countries.columns if c not in ("fetch_id", "country_query")]
    reqs = countries.select("fetch_id", "country_query", *extra)
    if partitions:
        reqs = reqs.repartition(partitions)
    out_schema = _landed(reqs.schema)
    fetched = reqs.mapInPandas(
        _fetch_partitions(lambda row: {"country": row["country_query"]}, fetcher, "fetch_id"), out_schema
    )
    return fetched.select(*[f.name for f in schemas.UNIVERSITY_PAGES.fields])


def land(df: DataFrame, landing: str) -> DataFrame:
    """Append fetched responses to a landing folder in one commit and return them as landed."""
    df.write.mode("append").parquet(landing)
    return df.sparkSession.read.schema(df.schema).parquet(landing)


__all__ = ["HttpFetcher", "fetch_notice_pages", "fetch_searches", "fetch_universities", "land", "notice_params"]
