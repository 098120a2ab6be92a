"""Tests for image jobs, using DataFrames and directories of synthetic files."""

from dataclasses import replace

import numpy as np
import pytest
from tallyband.plans.images import catalogue, queries
from tests.comparing import assert_same_rows
from tests.rows import create_files_df


def test_validation_files_do_not_affect_class_indices(spark):
    paths = [
        "train/b/1",
        "train/b/x/2",
        "train/Z/1",
        "train/é/1",
        "val/a/1",
        "val/b/1",
        "new/c/1",
        "train/loose",
    ]
    expected = [("Z", 0, 1, 0), ("a", None, 0, 1), ("b", 1, 2, 1), ("é", 2, 1, 0)]
    assert_same_rows(
        catalogue.index_classes(create_files_df(spark, dict.fromkeys(paths))), expected
    )
    assert_same_rows(catalogue.index_classes(create_files_df(spark, {})), [])
