"""DataFrame -> DataFrame operators over the typed logs."""
