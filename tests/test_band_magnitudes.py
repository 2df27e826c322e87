import numpy as np

from strata.operators import signal


def test_bands_of_many_frames_in_one_batch(spark, monkeypatch):
    """Ten frames, transformed three at a time, give what each gives alone."""
    monkeypatch.setattr(signal, "FRAMES_AT_ONCE", 3)
    frames = np.random.default_rng(1).standard_normal((10, 2, 40))
    df = spark.createDataFrame([(i, x.tolist(), y.tolist()) for i, (x, y) in enumerate(frames)],
                               "id long, x_values array<double>, y_values array<double>").coalesce(1)
    got = {(r["id"], r["channel"]): r["bands"] for r in signal.band_magnitudes(df, ["id"], ["x", "y"], 5).collect()}
    assert len(got) == 20
    for (i, channel), bands in got.items():
        spectrum = np.log1p(np.abs(np.fft.rfft(frames[i]["xy".index(channel)]))[1:])
        assert np.allclose(bands, [part.mean() for part in np.array_split(spectrum, 5)])
