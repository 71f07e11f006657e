"""Result tables composed from the operators.

Each module offers ``build_<table>(inputs...)`` transforms over DataFrames and
``<table>(spark, root)`` jobs that read the input tables of a data folder.
"""
