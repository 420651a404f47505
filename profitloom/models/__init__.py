"""Models that predict marketplace fees, refund risk and future order volume."""
