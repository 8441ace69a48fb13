"""CSV files read with inferred or given column types."""

import datetime as dt
import os

from tillroll.sources.csv import read_csv


def test_types_are_inferred_or_given_and_quotes_kept(spark, scratch):
    path = os.path.join(scratch, "made_up.csv")
    with open(path, "w") as file:
        file.write('id,price,day,note\n1,2.50,2024-01-31,"red, ""large""\nbox"\n2,,2024-02-01,\n')
    inferred = read_csv(spark, path, multiline=True)
    assert dict(inferred.dtypes) == {"id": "int", "price": "double", "day": "date", "note": "string"}
    assert [tuple(r) for r in inferred.orderBy("id").collect()] == [
        (1, 2.5, dt.date(2024, 1, 31), 'red, "large"\nbox'), (2, None, dt.date(2024, 2, 1), None)]
    given = read_csv(spark, path, "id string, price decimal(5,2), day string, note string", multiline=True)
    assert [r.id for r in given.orderBy("id").collect()] == ["1", "2"]
