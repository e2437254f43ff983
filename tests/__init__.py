import sys

from pyspark import cloudpickle

# Stand-ins for web sources run inside tasks, wherever pytest was started from.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
