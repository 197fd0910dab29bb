"""Brute-force versions of the request log, processed one request at a time.

They follow the rules literally over plain Python objects and serve as the
expected results for the Spark jobs on small inputs.
"""

from __future__ import annotations

import json
import math

STRUCTS = {
    "orgaoEntidade": ["cnpj", "razaoSocial", "poderId", "esferaId"],
    "unidadeOrgao": ["ufSigla", "ufNome", "municipioNome", "codigoIbge", "codigoUnidade", "nomeUnidade"],
}
SCALARS = {
    "numeroControlePNCP": "string",
    "anoCompra": "integer",
    "sequencialCompra": "integer",
    "objetoCompra": "string",
    "informacaoComplementar": "string",
    "valorTotalEstimado": "number",
    "valorTotalHomologado": "number",
    "modalidadeId": "integer",
    "modalidadeNome": "string",
    "modoDisputaId": "integer",
    "modoDisputaNome": "string",
    "situacaoCompraId": "integer",
    "situacaoCompraNome": "string",
    "srp": "boolean",
    "linkSistemaOrigem": "string",
    "dataPublicacaoPncp": "string",
    "dataAberturaProposta": "string",
    "dataEncerramentoProposta": "string",
    "dataAtualizacao": "string",
}


def _pairs_hook(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise KeyError("repeated")
    return dict(pairs)


def _fits(value, kind) -> bool:
    if value is None:
        return True
    if kind == "string":
        return isinstance(value, str)
    if kind == "boolean":
        return isinstance(value, bool)
    if kind == "integer":
        return isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31
    if kind == "number":
        return isinstance(value, (int, float)) and not isinstance(value, bool) and math.isfinite(value)
    return False


def allowed_paths() -> dict[str, str]:
    paths = dict(SCALARS)
    for parent, fields in STRUCTS.items():
        paths[parent] = "object:" + parent
        for f in fields:
            paths[f"{parent}.{f}"] = "string"
    return paths


def reject_reason(new_data: str | None) -> str | None:
    """The first reason an update's new_data is invalid, or None."""
    if new_data is None:
        return "missing"
    try:
        obj = json.loads(new_data, object_pairs_hook=_pairs_hook)
    except KeyError:
        return "repeated_path"
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    if not obj:
        return "empty"
    paths = allowed_paths()
    if any(k not in paths for k in obj):
        return "unknown_path"
    for k, v in obj.items():
        kind = paths[k]
        if kind.startswith("object:"):
            fields = STRUCTS[kind.split(":")[1]]
            if v is None:
                continue
            if not isinstance(v, dict) or any(f not in fields or not _fits(x, "string") for f, x in v.items()):
                return "type_mismatch"
        elif not _fits(v, kind):
            return "type_mismatch"
    return None


def _typed(v, kind):
    if v is None:
        return None
    if kind == "number":
        return float(v)
    return v


def apply_log(docs: list[dict], requests: list[dict], ops=("update", "delete")):
    """Process requests in (requested_at, request_id) order; return (documents, outcomes)."""
    docs = {d["_id"]: dict(d) for d in docs}
    outcomes = {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        if r["op"] not in ops:
            continue
        if r["op"] == "update":
            reason = reject_reason(r["new_data"])
            if reason:
                outcomes[r["request_id"]] = ("invalid", None)
                continue
        targets = sorted(i for i, d in docs.items() if r["pncp_id"] is not None and d["numeroControlePNCP"] == r["pncp_id"])
        if not targets:
            outcomes[r["request_id"]] = ("not_found", None)
            continue
        t = targets[0]
        if r["op"] == "delete":
            del docs[t]
            outcomes[r["request_id"]] = ("deleted", t)
            continue
        doc = docs[t]
        for path, value in json.loads(r["new_data"]).items():
            if "." in path:
                parent, field = path.split(".")
                cur = doc.get(parent)
                cur = dict(cur) if cur is not None else {f: None for f in STRUCTS[parent]}
                cur[field] = value
                doc[parent] = cur
            elif path in STRUCTS:
                doc[path] = None if value is None else {f: value.get(f) for f in STRUCTS[path]}
            else:
                doc[path] = _typed(value, SCALARS[path])
        outcomes[r["request_id"]] = ("updated", t)
    return docs, outcomes
