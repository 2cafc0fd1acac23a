from skyfold.__main__ import main


def test_build_then_validate(spark, sf0001, tmp_path):
    out = str(tmp_path / "built")
    assert main(["build", sf0001, out, "--reference-date", "2025-06-01"]) == 0
    assert main(["validate", out]) == 0
    assert main(["validate", str(tmp_path / "empty")]) == 1
