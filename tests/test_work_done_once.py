"""Whole jobs find the terms of a text once and sort no texts."""

import os

import pytest

from tonecraft.operators import terms
from tonecraft.plans import analysis, classifiers, scoring


@pytest.mark.parametrize("train", [scoring.save_sentiment_model, classifiers.train_star_classifier])
def test_training_finds_the_terms_of_a_text_once(spark, data_dir, monkeypatch, train):
    calls, find = [], terms._vocabulary_terms
    monkeypatch.setattr(terms, "_vocabulary_terms", lambda *args, **more: calls.append(args) or find(*args, **more))
    train(spark, os.path.join(data_dir, "sf0.001"))
    assert len(calls) == 1


def test_session_steps_are_numbered_without_their_texts(spark, data_dir, monkeypatch):
    sorted_columns, number = [], analysis.dense_positions
    monkeypatch.setattr(analysis, "dense_positions", lambda rows, *args, **more: sorted_columns.append(rows.columns) or number(rows, *args, **more))
    steps = analysis.interactive_session_replay(spark, os.path.join(data_dir, "sf0.001"))
    assert len(sorted_columns) == 2 and not any("text" in columns for columns in sorted_columns)
    assert steps.filter("kind = 'move' AND text IS NOT NULL").count() > 0
