"""The stages in a row, on the small tables and on those with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from acctflow.llm.tables import read, stored
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_takes_effect_and_keeps_the_columns(spark, folder):
    root = os.path.join(data_dir(), folder)
    docs = read(spark, root, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.where("start = 0").count() == sizes[4]
