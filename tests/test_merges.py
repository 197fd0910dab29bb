"""Upserts and idempotent appends against plain Python and against themselves."""

import os
from licita.plans import store as S


def _links(folder, tmp_dir, replace=None):
    """A folder with the landed tables of `folder`, with some tables swapped for others."""
    os.makedirs(tmp_dir, exist_ok=True)
    for name in os.listdir(folder):
        target = (replace or {}).get(name, os.path.join(folder, name))
        os.symlink(target, os.path.join(tmp_dir, name))
    return tmp_dir


def test_store_dedupe_is_idempotent(spark, sf001, tmp_dir):
    once = S.store_dedupe(spark, sf001, output=f"{tmp_dir}/d1")
    folder = _links(sf001, f"{tmp_dir}/again", {"notice_store.parquet": f"{tmp_dir}/d1"})
    assert sorted(map(tuple, S.store_dedupe(spark, folder).collect())) == sorted(map(tuple, once.collect()))
