"""Every warehouse query against its reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from martlet.plans import  kimball


def test_history_merge_matches_full_build(spark, sf001, same_as_sql):
    same_as_sql(kimball.dim_user_history_merge_from_folder(spark, sf001), kimball.DIM_USER_HISTORY_SQL, sf001)
