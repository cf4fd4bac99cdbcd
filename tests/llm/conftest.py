import os

import pytest

from ebbwatch.llm.vocabulary import DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
