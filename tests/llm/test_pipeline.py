"""The whole pipeline on small tables."""

import os
import random

import pytest
from pulsevault.llm.jaccard_join import near_duplicate_groups
from pulsevault.llm.quality_rules import judge_quality
from pulsevault.session import work_root

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "li", "mo") for b in ("ma", "no", "pe", "ri", "su", "ta", "ve")]


def made_up(seed, n=70):
    rng = random.Random(seed)
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def intermediates(spark):
    folder = f"{work_root(spark)}/pulsevault/intermediate"
    return set(os.listdir(folder)) if os.path.exists(folder) else set()


@pytest.mark.parametrize("step", [judge_quality, near_duplicate_groups])
def test_a_step_leaves_only_its_result_on_disk(spark, step):
    texts = [made_up(i // 2) + " end" * (i % 2) for i in range(20)]
    documents = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    before = intermediates(spark)
    assert step(documents).count()
    assert len(intermediates(spark) - before) == 1
