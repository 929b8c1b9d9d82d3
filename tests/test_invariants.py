"""Relations that must hold between the results of different jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork.plans.incidents import jobs as incidents
from fieldwork.plans.text import jobs as text
from fieldwork.plans.weather import jobs as weather

from .conftest import data_dir

FOLDER = data_dir("sf0.01")


def total(df, col="n"):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_text_counts_agree(spark):
    profile = text.corpus_profile(spark, FOLDER).first()
    assert total(text.word_count(spark, FOLDER)) == text.token_table(spark, FOLDER).count()
    assert total(text.word_frequency(spark, FOLDER)) == profile.n_words
    assert text.word_frequency(spark, FOLDER).count() == profile.n_distinct_words
    symbols = text.symbol_frequency(spark, FOLDER)
    assert total(symbols) == profile.n_symbols and symbols.count() == profile.n_distinct_symbols
    assert text.letter_count_by_frequency(spark, FOLDER).count() == profile.n_distinct_letters
    by_file = text.word_count_by_file(spark, FOLDER).groupBy("token").agg(F.sum("n").alias("n"))
    assert sorted(by_file.collect()) == sorted(text.word_count(spark, FOLDER).collect())
    per_file = text.corpus_profile_by_file(spark, FOLDER)
    for c in ("n_lines", "n_words", "n_symbols"):
        assert total(per_file, c) == profile[c]


def test_search_counts_agree(spark):
    n = text.matching_line_total(spark, FOLDER).first().n_matches
    assert text.line_search(spark, FOLDER).count() == n
    by_term = {r.needle: r.n_lines for r in text.line_match_counts_by_term(spark, FOLDER).collect()}
    assert by_term["The"] == n and by_term[""] == text.corpus_profile(spark, FOLDER).first().n_lines


def test_weather_extremes_agree(spark):
    both = {r.year: r for r in weather.temperature_extremes_by_year(spark, FOLDER).collect()}
    highs = dict(weather.max_temperature_by_year(spark, FOLDER).collect())
    lows = dict(weather.min_temperature_by_year(spark, FOLDER).collect())
    assert highs.keys() == lows.keys() == both.keys()
    for year, r in both.items():
        assert r.min_temp_tenths <= r.max_temp_tenths
        assert (r.max_temp_tenths, r.min_temp_tenths) == (highs[year], lows[year])
    quality = weather.reading_quality_by_year(spark, FOLDER)
    assert total(quality, "n_valid") == total(weather.temperature_extremes_by_year(spark, FOLDER), "n_valid")


def test_near_point_counts_agree_and_grow_with_the_radius(spark):
    near = incidents.assaults_near_point_total(spark, FOLDER).first().n
    landmarks = {r.landmark_id: r.n for r in incidents.assaults_near_landmarks(spark, FOLDER).collect()}
    assert landmarks[100] == near
    bands = dict(incidents.distance_band_counts(spark, FOLDER).collect())
    assert bands.get(0, 0) == near
    assert total(incidents.assaults_near_point_by_year(spark, FOLDER)) == near
    by_type = dict(incidents.offense_count_near_point_by_type(spark, FOLDER).collect())
    assert by_type.get("aggravated assault", 0) == near
    counts = [incidents.assaults_near_point_total(spark, FOLDER, radius_m=r).first().n
              for r in (25.0, 50.0, 100.0, 400.0, 1600.0)]
    assert counts == sorted(counts)


def test_quality_classes_add_up(spark):
    for r in incidents.incident_quality_report(spark, FOLDER).collect():
        assert r.n_lines == r.n_header + r.n_short + r.n_bad_xy + r.n_bad_latlon + r.n_ok
