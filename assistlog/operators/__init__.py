"""Operators over log DataFrames: typed log families, metric views, ad-hoc KPIs,
report calculations, audits and question labelling."""
