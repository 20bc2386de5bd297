"""DataFrame operators. Each takes DataFrames (and a :class:`~cohortlens.config.StudyConfig`
or plain parameters) and returns a lazy DataFrame; none collects data."""
