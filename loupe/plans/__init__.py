"""End-to-end jobs. Each module holds jobs over DataFrames, ``run_*`` entry points
that read named tables from a folder, and equivalent SQL used by the tests."""
