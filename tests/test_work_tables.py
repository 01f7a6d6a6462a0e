"""Large runs remove their stored bins and their waves of scores once nothing reads them."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from reelrank.queries import streams
from reelrank.session import ensure_shared_folder
from reelrank.settings import FactorSettings, Settings, TreeSettings

SETTINGS = Settings(
    term_count=3,
    factors=FactorSettings(factor_count=2, iterations=1, min_blocks=1),
    trees=TreeSettings(round_budget=1, max_depth=1),
)


@pytest.fixture
def columns_left(spark, tiny_folder, tmp_path):
    """Run a query as if its logs were large, and name the columns of the work tables it leaves."""

    def run(query):
        shared = Path(ensure_shared_folder(spark))
        before = set(shared.rglob("*.parquet"))
        large = {
            "MAX_VECTOR_ROWS": 0,
            "MAX_STAR_JOIN_ROWS": 0,
            "_wave_count": lambda rows: 2,
        }
        with mock.patch.multiple("reelrank.models.recommender", **large):
            assert query(spark, tiny_folder, SETTINGS, str(tmp_path)).collect()
        left = set(shared.rglob("*.parquet")) - before
        return [
            set(pq.read_schema(path).names)
            for path in left
            if "table" not in path.parts
        ]

    return run


def assert_no_bins_or_scores(tables):
    assert not any(names & {"features", "regressor_score"} for names in tables)


def test_a_scoring_stream_keeps_scores_only_in_its_table(columns_left):
    assert_no_bins_or_scores(columns_left(streams.stream_score_candidates))
