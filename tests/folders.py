"""Where the test tables live: the folder named by TEST_DATA_DIR holds sf0.001,
sf0.01, sf0.1 and odd."""

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_folder(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)
