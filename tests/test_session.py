import os
import tempfile

from strata.session import scratch_path, write_bytes


def test_write_bytes_through_hadoop_paths(spark):
    folder = tempfile.mkdtemp(prefix="write-bytes-")
    write_bytes(spark, f"file://{folder}/a/b.bin", b"\x00\x01zip")
    with open(f"{folder}/a/b.bin", "rb") as f:
        assert f.read() == b"\x00\x01zip"


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    root = spark.sparkContext.getCheckpointDir().rstrip("/")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not os.path.exists(a.replace("file:", ""))


def test_python_workers_import_the_package_from_any_folder(data_root):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from strata.session import build_session\n"
        "from strata.plans import accel\n"
        "spark = build_session('local[2]', 'worker-import', 2)\n"
        f"print('frames', accel.dft_features(spark, {data_root + '/sf0.001'!r}).count())\n"
        "spark.stop()\n")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tempfile.mkdtemp(prefix="elsewhere-"), env=env,
                         capture_output=True, text=True, timeout=600)
    assert "frames" in out.stdout, out.stderr[-2000:]


def test_threads_ship_the_package_once(spark, monkeypatch):
    from concurrent.futures import ThreadPoolExecutor

    from strata import session
    packed, pack = [], session._packed

    def renamed(spark):
        archive = pack(spark)
        packed.append(archive.replace("strata.zip", "again.zip"))
        os.rename(archive, packed[-1])
        return packed[-1]
    monkeypatch.setattr(session, "_packed", renamed)
    monkeypatch.setattr(session, "_SHIPPED", set())
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(session.ship_package, [spark] * 16))
    assert len(packed) == 1
