"""Preprocessing, models and model evaluation.

All models follow the same convention. They are fitted on *examples*: a DataFrame with `id`
(bigint), `features` (array<double>) and, for supervised models, `label`. Regressors also accept
`copies`, a frequency weight giving the number of rows an example represents. A fitted model is an
immutable dataclass that `persistence` can save, and its `predict(df, output)` adds one column to
any DataFrame that has `features`.
"""
