import pytest

from encore.sources.jdbc import range_read_options


def test_range_options_cover_every_id():
    opts = range_read_options(1_000_000_001, 1_000_000_200, 8)
    assert opts == {"partitionColumn": "id", "lowerBound": "1000000001", "upperBound": "1000000201",
                    "numPartitions": "8"}


def test_range_options_never_exceed_the_id_span():
    assert range_read_options(5, 7, 64)["numPartitions"] == "3"
    with pytest.raises(ValueError):
        range_read_options(9, 1, 4)
