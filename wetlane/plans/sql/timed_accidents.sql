SELECT *, data_inversa AS fecha, hour(horario::TIME)::INTEGER AS hora, data_inversa + horario::TIME AS happened_at
FROM ${stage_accidents}
