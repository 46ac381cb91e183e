"""Where the sample tables lie."""

import os


def data_dir(sf: str = "sf0.001") -> str:
    """Folder of one scale of the sample tables, below $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
