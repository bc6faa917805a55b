from pathlib import Path

import pytest

from barsmith.llm.queries import TOKENIZER_FILE
from barsmith.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def larger_data_dir(data_dir):
    """Directory of a provided test dataset with enough labelled documents to measure accuracy."""
    return str(Path(data_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark, TOKENIZER_FILE)
