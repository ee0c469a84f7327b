import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from martwright.kernels.distances import nearest_sites

RUN_SHIPPED_KERNEL = """
import pickle, sys
sys.modules["martwright"] = None
kernel, arguments = pickle.load(sys.stdin.buffer)
print(kernel(*arguments)["site_id"][0])
"""


def test_pickled_kernels_run_without_library_installed():
    coords = {"lat": [1.0], "lon": [2.0]}
    task = nearest_sites, (pa.table(coords), pa.table({"site_id": [7], **coords}))
    command = [sys.executable, "-c", RUN_SHIPPED_KERNEL]
    assert (
        int(subprocess.check_output(command, input=cloudpickle.dumps(task), timeout=60))
        == 7
    )


@pytest.mark.parametrize("ids", [[1, 2], [2, 1]])
def test_nearest_sites_breaks_ties_by_lowest_id(ids):
    sites = pa.table({"site_id": ids, "lat": [47.3, 47.3], "lon": [179.2, -179.6]})
    points = pa.table(
        {"lat": [float(lat) for lat in range(-80, 81)], "lon": [179.8] * 161}
    )
    assert set(nearest_sites(points, sites)["site_id"].to_pylist()) == {1}
