"""Tests for validation of caller-selected features and embedding dimensions."""

import logging
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from clicktraits.jobs.examples import assemble_chosen_examples, build_pooled_examples
from clicktraits.jobs.layout import Layout
from clicktraits.plans.folds import stratified_folds
from clicktraits.plans.profiles_sql import STANDARDIZED_PROFILE
from clicktraits.sources.tables import read_table
from tests.comparing import rows_of


def test_layout_rejects_unknown_features_and_empty_selection():
    with pytest.raises(ValueError, match="colour"):
        Layout({"colour": 4})
    with pytest.raises(ValueError, match="height"):
        Layout({}, ["height"])
    with pytest.raises(ValueError, match="need a feature"):
        Layout({}, [])


def test_assembly_rejects_embeddings_shorter_than_channel_width(spark, tiny_dir):
    with pytest.raises(ValueError, match="has 8 values, not 9"):
        assemble_chosen_examples(
            spark, tiny_dir, layouts={"wide": Layout({"ad_id": 2, "industry": 9})}
        )
