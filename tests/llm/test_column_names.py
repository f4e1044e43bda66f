"""Documents keep their own columns, whatever they are called."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from millrace.llm.decontamination import drop_contaminated
from millrace.llm.mixing import mix
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.personal_data import mask_personal_data
from millrace.llm.quality import fit_additive, text_features, with_quality

NAMES = ["_row_key", "_cell", "_count", "_source", "_lang", "_topic", "a.b", "size", "fp", "root", "score"]


def test_columns_of_any_name_survive(spark):
    rows = [(1, "red fish swim in the deep blue sea", "web", "en"), (2, None, None, None), (3, "ten green bottles on a wall", "web", "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    documents = documents.withColumns({name: F.lit(name) for name in NAMES})
    benchmark = spark.createDataFrame([(1, "ten green bottles on a wall")], "item_id long, text string")
    features = fit_additive(np.array([text_features("one two three"), text_features("")] * 10), np.arange(20) % 2)
    for result, count in (
        (drop_near_duplicates(documents), 3), (drop_contaminated(documents, benchmark), 2), (mix(documents), 3),
        (mask_personal_data(documents), 3), (with_quality(documents, features), 3),
    ):
        found = result.select(*(f"`{name}`" for name in documents.columns)).collect()
        assert len(found) == count and all(row[name] == name for row in found for name in NAMES)
