from tests.support.fixtures import dirty_dir, sample_dir, spark

__all__ = ["dirty_dir", "sample_dir", "spark"]
