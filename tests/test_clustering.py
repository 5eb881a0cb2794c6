import numpy as np
import pytest
from logwright.clustering.behaviour_model import cluster_log_files
from logwright.clustering.request_model import RequestModel, fit_request_model
from logwright.sources.literals import create_literal_df
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.made_up import NOON, make_lines_df, log_line, make_requests_df


@pytest.fixture(params=["sample_data", "odd_data"])
def filled_data(request) -> str:
    return request.getfixturevalue(request.param)


def request_features(data_dir: str, table_name: str) -> tuple[list[int], np.ndarray]:
    method_indices = plain.index_methods(
        record.method
        for record in plain.requests_by_id(data_dir, "server_log").values()
    )
    points = {
        line_id: (record.status, method_indices.get(record.method, len(method_indices)))
        for line_id, record in plain.requests_by_id(data_dir, table_name).items()
        if record.method and record.status is not None
    }
    return list(points), np.array(list(points.values()), dtype=float)


def total_sum_of_squares(points: np.ndarray) -> float:
    return ((points - points.mean(axis=0)) ** 2).sum()


def test_saved_model_labels_unseen_methods_and_breaks_ties_by_lowest_cluster_id(
    spark, output
):
    training_df = make_requests_df(
        spark, [log_line(status=200), log_line(status=400), '"PUT /no-status"']
    )
    fit_request_model(training_df).save(output)
    model = RequestModel.load(spark, output)
    assert model.clusters == [(0, 200, 0, 1, 0), (1, 400, 0, 1, 0)]

    lines = [
        log_line(status=300),
        log_line(status=301, method="NEW"),
        log_line(method="OTHER"),
        log_line(method="PUT"),
    ]
    predictions_df = model.label(make_requests_df(spark, [*lines, "junk"])).select(
        "line_id", "method_index", "prediction"
    )
    assert_rows(predictions_df, [(0, 0, 0), (1, 2, 1), (2, 2, 0), (3, 1, 0)])


def test_load_raises_if_model_is_missing(spark, output):
    with pytest.raises(FileNotFoundError):
        RequestModel.load(spark, output)


def blobs(spark):
    rng = np.random.default_rng(0)
    points = np.concatenate(
        [rng.normal(centre, 1, (500, 2)) for centre in ((0, 0), (10, 20), (20, 0))]
    )
    return points, create_literal_df(
        spark,
        [(*point, 1) for point in points.tolist()],
        "x double, y double, weight int",
    )


def test_saved_behaviour_model_labels_new_files_without_training_log(
    spark, tmp_path, output
):
    training_path = tmp_path / "training.log"
    new_path = tmp_path / "new.log"
    training_path.write_text(
        "\n".join([log_line(status=200)] * 2 + [log_line("b.example", status=500)])
    )
    new_path.write_text(
        "\n".join([log_line("unseen.example", status=500, size="-"), "junk"])
    )
    cluster_log_files(spark, str(training_path), str(new_path), output)
    training_path.unlink()
    [row] = cluster_log_files(spark, None, str(new_path), output).collect()
    assert row[:5] == ("new.log", "unseen.example", NOON, 500, 0)
    assert row.features == pytest.approx([-5 / 3**0.5, 0, 0, 2 / 3**0.5, 0])
    assert (row.prediction, row.distance, len(row.centres)) == (
        0,
        pytest.approx(3**0.5),
        2,
    )
