"""DataFrame-to-DataFrame operators of the ride job, for batch and streams alike."""
