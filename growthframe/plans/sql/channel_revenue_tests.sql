-- revenue in the first 90 days per user, ranked anew within each pair of channels
with s as (
    select user_id, session_id, max_by(session_start, ingested_at) session_start, max_by(lower(trim(channel, E' \t\n\r')), ingested_at) channel
    from app_sessions where user_id is not null group by user_id, session_id
), u as (
    select user_id, min(session_start) t0, arg_min(channel, (session_start, session_id)) channel from s group by user_id
    having min(session_start) <= timestamptz '2026-07-01 00:00:00+00' - interval 90 days
), p as (
    select distinct on (payment_id) user_id, paid_at, amount from payments
    where lower(trim(status, E' \t\n\r')) = 'succeeded' and amount is not null
), v as (
    select u.user_id, u.channel, coalesce(sum(p.amount), 0)::double x
    from u left join p on p.user_id = u.user_id and p.paid_at >= u.t0 and p.paid_at < u.t0 + interval 90 days group by all
), pairs as (
    select a.channel channel_a, b.channel channel_b from (select distinct channel from v) a, (select distinct channel from v) b
    where a.channel < b.channel
), pooled as (
    select channel_a, channel_b, channel = channel_a is_a, x,
           rank() over w + (count(*) over (partition by channel_a, channel_b, x) - 1) / 2.0 r,
           count(*) over (partition by channel_a, channel_b, x) t
    from pairs join v on v.channel in (channel_a, channel_b) window w as (partition by channel_a, channel_b order by x)
), g as (
    select channel_a, channel_b, count(*) filter (is_a) n_a, count(*) filter (not is_a) n_b, avg(x) filter (is_a) mean_a,
           avg(x) filter (not is_a) mean_b, sum(r::double) filter (is_a) ra, sum(t::double * t - 1) ties
    from pooled group by all
), z as (
    select *, ra - n_a * (n_a + 1.0) / 2 u,
           n_a::double * n_b / 12 * (n_a + n_b + 1 - ties / ((n_a + n_b)::double * (n_a + n_b - 1))) variance from g
), q as (
    select *, case when variance > 0 then greatest(abs(u - n_a::double * n_b / 2) - 0.5, 0) / sqrt(variance) end z from z
), tail as (
    -- two-sided normal tail: Simpson's rule on the density from 0 to z
    select channel_a, channel_b, case when z is not null then greatest(0, 1 - 2 * (select sum(
        (case when k in (0, 2000) then 1 when k % 2 = 1 then 4 else 2 end) * exp(-(z * k / 2000) * (z * k / 2000) / 2))
        from range(2001) i(k)) * z / 2000 / 3 / sqrt(2 * pi())) end p_value from q
), h as (
    select *, case when p_value is not null then (count(p_value) over () - row_number() over (order by p_value nulls last) + 1) * p_value end s from tail
)
select channel_a, channel_b, n_a, n_b, mean_a, mean_b, u, z, h.p_value,
       case when h.p_value is not null then least(1, max(s) over (order by h.p_value nulls last rows unbounded preceding)) end p_holm,
       case when h.p_value is not null then least(1, max(s) over (order by h.p_value nulls last rows unbounded preceding)) end < 0.05 significant
from q join h using (channel_a, channel_b)
