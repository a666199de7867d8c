import pytest

from fleetgauge.scratch import create_scratch_folder, temporary_scratch
from fleetgauge.sources.storage import exists


def test_temporary_scratch_deletes_only_its_own_folders_even_on_error(spark):
    before_dir = create_scratch_folder(spark, "before")
    with temporary_scratch(spark):
        outer_dir = create_scratch_folder(spark, "outer")
        with pytest.raises(RuntimeError), temporary_scratch(spark):
            inner_dir = create_scratch_folder(spark, "inner")
            raise RuntimeError
        assert exists(spark, outer_dir) and not exists(spark, inner_dir)
        later_dir = create_scratch_folder(spark, "later")
    after_dir = create_scratch_folder(spark, "after")
    remaining_dirs = [
        path
        for path in (before_dir, outer_dir, later_dir, after_dir)
        if exists(spark, path)
    ]
    assert remaining_dirs == [before_dir, after_dir]
