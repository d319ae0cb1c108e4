"""Single-pass jobs against DuckDB SQL that states what each one returns."""

import pytest


def test_jobs_without_movie_columns_do_not_join_the_catalogue(spark, sf0001):
    from marquee.plans import approximate, exploration
    for job in (exploration.variety_distribution, exploration.variety_rating_heatmap, exploration.variety_rating_matrix,
                exploration.rating_value_frequencies, exploration.ratings_per_year, exploration.user_activity_profile,
                approximate.approx_rating_quartiles, approximate.approx_top_movies, approximate.approx_raters_per_movie):
        assert "movies.parquet" not in str([*job(spark, sf0001).inputFiles()]), job.__name__
