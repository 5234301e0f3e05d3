"""Curation compared with the same steps written as plain Python over the sf0.01 tables."""

import hashlib
import json
import math
import os
from pathlib import Path

import numpy as np
import pytest
from finpassage.operators.profile import token_budget_filter, token_counts
from finpassage.plans import curation
from finpassage.sources.tables import read_table

LIMIT, THRESHOLD, K = 200, 0.95, 120


@pytest.fixture(scope="module")
def corpus(spark, tables):
    return read_table(spark, tables, "qa_records"), read_table(spark, tables, "qa_vectors")


@pytest.fixture(scope="module")
def result(corpus):
    return curation.curate_qa(*corpus, limit=LIMIT, threshold=THRESHOLD, k=K)


def test_a_stage_without_rows_is_still_profiled(corpus):
    none_left = curation.curate_qa(*corpus, keywords=["no text holds this"])
    rows = {(r.stage, r.field): (r.rows, r.mean) for r in curation.curation_report(none_left).collect()}
    assert len(rows) == 9 and rows["final", "total"] == (0, None)
