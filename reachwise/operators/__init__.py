"""DataFrame -> DataFrame building blocks of the channel-preference jobs."""
