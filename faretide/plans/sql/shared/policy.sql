-- Surge bands as half-open ranges of the multiplier, and the caps by zone type.
six_bands (surge_band, coarse_band, lower_edge, from_multiplier, below_multiplier) AS (
    VALUES
        ('1.0x', '1.0x', 1.0, 0.0, 1.1),
        ('1.1-1.3x', '1.1-1.3x', 1.1, 1.1, 1.3),
        ('1.3-1.5x', '1.3-1.5x', 1.3, 1.3, 1.5),
        ('1.5-1.8x', '1.5-1.8x', 1.5, 1.5, 1.8),
        ('1.8-2.2x', '1.8x+', 1.8, 1.8, 2.2),
        ('2.2x+', '1.8x+', 2.2, 2.2, 1000000000000.0)
),
caps (zone_type, cap_low, cap_high) AS (
    VALUES
        ('Residential', 1.5, 1.5),
        ('Business', 1.6, 1.6),
        ('Tech park', 1.8, 1.8),
        ('Nightlife', 2.0, 2.2),
        ('Airport', 2.0, 2.2)
)
