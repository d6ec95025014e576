import pytest

from tests import samples
from tests.samples import EVENTS
from viewmart import cli


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that fills in path options such as ``--lake`` with matching paths under ``tmp_path``."""
    (tmp_path / "registry.csv").write_text(
        "\n".join(map(",".join, [("media_id", "channel"), *samples.REGISTRY]))
    )
    paths = {
        f"--{name}": tmp_path / name for name in ("lake", "target", "archive", "output")
    }
    paths["--registry"] = tmp_path / "registry.csv"

    def execute(command):
        return cli.execute(
            spark,
            [f"{arg}={paths[arg]}" if arg in paths else arg for arg in command.split()],
        )

    return execute


def test_query_writes_result(spark, run, awkward_dir, tmp_path):
    assert run(f"query top_countries --tables {awkward_dir} --output") == 0
    assert spark.read.parquet(f"{tmp_path}/output").columns == [
        "place",
        "country",
        "visitors",
    ]
