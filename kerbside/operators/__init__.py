"""DataFrame transformations.

Unless documented otherwise, ``events`` is the flattened ride log (see :func:`prepare.flatten_rides`) and ``venues``
holds the flattened venue events. The log may contain duplicate events; each operator documents whether it counts them.
"""
