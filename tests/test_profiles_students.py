import math

import pytest
from flintwork.plans import students as S


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_grades_are_predicted_from_the_other_fields(spark, data_root, which):
    folder = f"{data_root}/{which}"
    row = S.predict_student_grades(spark, folder).first()
    assert row.train_rows + row.test_rows == S.load_student_records(spark, folder).count()
    assert math.isclose(row.sse, row.mse * row.test_rows, rel_tol=1e-9)
    assert row.mse < 0.6 * row.mse_baseline
