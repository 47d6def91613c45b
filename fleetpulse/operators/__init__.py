"""DataFrame -> DataFrame steps of the trip analytics: cleaning, speeds, money,
drivers, traffic, trailing leaders, feed checks and approximate counts."""
