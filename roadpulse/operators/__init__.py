"""DataFrame -> DataFrame transformations of the traffic domain."""
