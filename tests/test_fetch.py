"""Fetching with an injected fetch function: parameters sent, responses landed."""

import json

from licita import schemas
from licita.operators import pages as P
from licita.sources import fetch


def test_notice_params_skip_only_missing_optionals():
    row = {"data_inicial": "20250101", "data_final": "20251231", "codigo_modalidade": 6, "pagina": 1,
           "tamanho_pagina": 50, "codigo_modo_disputa": None, "uf": "", "codigo_municipio_ibge": "0"}
    assert fetch.notice_params(row) == {
        "dataInicial": "20250101", "dataFinal": "20251231", "codigoModalidadeContratacao": 6,
        "pagina": 1, "tamanhoPagina": 50, "uf": "", "codigoMunicipioIbge": "0",
    }


SEARCHES = (
    "data_inicial string, data_final string, codigo_modalidade int, codigo_modo_disputa int, uf string, "
    "codigo_municipio_ibge string, tamanho_pagina int"
)


def _pages(ends, broken=()):
    """A service whose searches have `ends[uf]` pages and which always fails for the pages in `broken`."""

    def answer(params, row):
        uf, page = params["uf"], params["pagina"]
        if (uf, page) in broken:
            return 503, "busy"
        return 200, json.dumps({"data": [{"numeroControlePNCP": f"{uf}-{page}"}] if page <= ends[uf] else []})

    return answer


def test_searches_are_walked_to_their_first_empty_page(spark, tmp_dir):
    rows = [("20250101", "20251231", 6, None, "PE", None, 50), ("20250101", "20251231", 6, 1, "BA", None, 50)]
    searches = spark.createDataFrame(rows + rows[:1], SEARCHES)
    answer = _pages({"PE": 120, "BA": 0}, broken={("PE", 7)})
    folder = f"{tmp_dir}/landing"
    landed = fetch.land(fetch.fetch_searches(searches, answer, partitions=2), folder)
    assert [f.name for f in landed.schema.fields] == [f.name for f in schemas.NOTICE_PAGES.fields]
    assert landed.count() == 122
    keys = sorted(r["key"] for r in P.valid_records(landed).collect())
    assert keys == sorted(f"PE-{p}" for p in range(1, 121) if p != 7)
    assert {r["codigo_modo_disputa"] for r in landed.where("uf = 'BA'").collect()} == {1}

    # Fetched again, the same pages are new responses with ids of their own.
    again = fetch.land(fetch.fetch_searches(searches, answer), folder)
    assert again.count() == again.select("page_id").distinct().count() == 244
    assert P.valid_records(again).count() == 238


def test_a_failing_search_is_given_up(spark):
    searches = spark.createDataFrame([("20250101", "20251231", 6, None, "PE", None, 50)], SEARCHES)
    got = fetch.fetch_searches(searches, lambda params, row: (503, "busy"), run="a").collect()
    assert sorted(r["pagina"] for r in got) == [1, 2, 3]
    assert {r["http_status"] for r in got} == {503}


def test_a_later_run_continues_unfinished_searches(spark, tmp_dir):
    rows = [("20250101", "20251231", 6, None, uf, None, 50) for uf in ("PE", "BA", "SP")]
    searches, ends = spark.createDataFrame(rows, SEARCHES), {"PE": 9, "BA": 2, "SP": 1}
    outage = _pages(ends, broken={("PE", p) for p in range(4, 10)})
    first = fetch.land(fetch.fetch_searches(searches.where("uf <> 'SP'"), outage, wait=0.01), f"{tmp_dir}/landing")
    assert sorted(r["pagina"] for r in first.where("uf = 'PE'").collect()) == [1, 2, 3, 4, 5, 6]
    later = fetch.land(fetch.fetch_searches(searches, _pages(ends), landed=first), f"{tmp_dir}/later")
    assert sorted((r["uf"], r["pagina"]) for r in later.collect()) == [*(("PE", p) for p in range(4, 11)), ("SP", 1), ("SP", 2)]
    assert fetch.fetch_searches(searches, _pages(ends), landed=first.unionAll(later)).count() == 0


def test_a_missing_page_is_fetched_again(spark):
    searches = spark.createDataFrame([("20250101", "20251231", 6, None, uf, None, 50) for uf in ("PE", "BA")], SEARCHES)
    whole = fetch.fetch_searches(searches, _pages({"PE": 4, "BA": 4}))
    for gap in ("pagina = 3 and uf = 'PE'", "pagina in (3, 5) and uf = 'PE'"):
        later = fetch.fetch_searches(searches, _pages({"PE": 4, "BA": 4}), landed=whole.where(f"not ({gap})"))
        assert sorted((r["uf"], r["pagina"]) for r in later.collect()) == [("PE", 3), ("PE", 4), ("PE", 5)]


def test_waits_grow_while_a_search_fails(monkeypatch):
    waits = []
    monkeypatch.setattr(fetch.time, "sleep", waits.append)
    row = dict(zip(["data_inicial", "data_final", "codigo_modalidade", "tamanho_pagina", "_first"], ["20250101", "20251231", 6, 50, 1], strict=True))
    batch = fetch.pd.DataFrame([{c: None for c in schemas.SEARCH_COLUMNS} | row])
    assert len(list(fetch._walk_partitions(lambda params, row: (503, "busy"), "a", 3, 3, 1)(iter([batch])))) == 3
    assert waits == [1, 2, 2, 4, 4, 8]


def test_one_connection_serves_many_requests(monkeypatch):
    opened = []

    class Connection:
        status = 200

        def __init__(self, host, timeout):
            opened.append(self)
            self.asked = []

        def request(self, method, target):
            self.asked.append(target)
            if len(opened) == 1 and len(self.asked) == 3:
                raise TimeoutError("slow")

        def getresponse(self):
            return self

        def read(self):
            return self.asked[-1].encode()

        def close(self):
            self.asked.append("closed")

    monkeypatch.setattr(fetch.http.client, "HTTPSConnection", Connection)
    get = fetch.HttpFetcher("https://search.example/find", 5)
    assert [get({"pagina": p}, {}) for p in (1, 2, 3)] == [(200, f"/find?pagina={p}") for p in (1, 2, 3)]
    assert [len(c.asked) for c in opened] == [4, 1]


def test_fetch_universities(spark):
    countries = spark.createDataFrame([(1, "Brazil"), (2, "chile ")], "fetch_id long, country_query string")

    def answer(params, row):
        return (200, "[]") if params["country"] == "Brazil" else (500, "error")

    rows = {r["fetch_id"]: (r["http_status"], r["body"]) for r in fetch.fetch_universities(countries, answer).collect()}
    assert rows == {1: (200, "[]"), 2: (500, "error")}
