"""Library tests. They require the sample tables in the ``TEST_DATA_DIR`` directory."""
