import pytest

from starloom.llm.recipe import load_piece_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_piece_vocabulary()
