"""DataFrame -> DataFrame operators of the surveillance engine."""
