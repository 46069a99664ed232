SELECT weather_code, standard, CASE WHEN weather_code <> 86 THEN coalesce(reworded, standard) END AS wordy
FROM (VALUES
    (0, 'Despejado', 'Cielo despejado'), (1, 'Mayormente despejado', 'Principalmente despejado'),
    (2, 'Parcialmente nublado', NULL), (3, 'Nublado', NULL), (45, 'Niebla', NULL), (48, 'Niebla con escarcha', NULL),
    (51, 'Llovizna leve', NULL), (53, 'Llovizna moderada', NULL), (55, 'Llovizna intensa', NULL),
    (61, 'Lluvia leve', NULL), (63, 'Lluvia moderada', NULL), (65, 'Lluvia intensa', NULL),
    (71, 'Nevada leve', NULL), (73, 'Nevada moderada', NULL), (75, 'Nevada intensa', NULL), (77, 'Granizo', NULL),
    (80, 'Chubasco leve', 'Chubascos leves'), (81, 'Chubasco moderado', 'Chubascos moderados'),
    (82, 'Chubasco intenso', 'Chubascos violentos'), (85, 'Chubasco de nieve leve', 'Chubascos de nieve leves'),
    (86, 'Chubasco de nieve intenso', NULL), (95, 'Tormenta', NULL), (96, 'Tormenta con granizo leve', NULL),
    (99, 'Tormenta con granizo intenso', NULL)
) AS labels (weather_code, standard, reworded)
